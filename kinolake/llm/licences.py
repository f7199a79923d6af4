"""Detect the licence of every file in a directory tree, using only Spark expressions and joins.

Notices are matched to templates by cosine similarity of sparse TF-IDF vectors, stored as one row
per term. A notice is any line, sentence, paragraph, run of paragraphs or comment block that has a
licence keyword, anywhere in a file, and also the full text of a licence file. A file without its
own notice inherits from the nearest ancestor directory that has a licence file.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinolake.llm.licence_templates import ALL_RIGHTS_RESERVED, standard_templates
from kinolake.llm.rows import text_or_empty
from kinolake.operators.joins import skew_join
from kinolake.sources.scratch import materialize

UNRECOGNISED = "NOASSERTION"

# A lowercased notice must contain one of these, or a word from a template that has none of them.
LICENCE_KEYWORDS = (
    "licen",
    "copyright",
    "rights",
    "permission",
    "public domain",
    "ed under",
    "cc by",
    "cc-by",
)

_LICENCE_FILE_PATTERN = r"(?i)^(?:(?:un)?licen[cs]e|copying)(?:[-_][^.]*(?:\.[0-9]+)*)?(?:\.(?:txt|md|rst|lesser))?$"
_TERM_PATTERN = r"\p{L}+|[0-9]+(?:\.[0-9]+)?"
# Normalizes the version in "v3", "3.0" and "GPLv3" to "3".
_VERSION_NOISE_PATTERN = r"(?:(?<=gpl)|\b)v(?=[0-9])|(?<=[0-9])\.0\b"
_LINE_END_PATTERN = r"\n"
_SENTENCE_END_PATTERN = r"(?<=[.!?;])\s|\n"
# A line without letters or digits, such as a bare comment marker.
_PARAGRAPH_END_PATTERN = r"\n[^\p{L}\p{N}\n]*+\n"
# A block comment or docstring, or consecutive lines that start with the same comment marker.
_COMMENT_BLOCK_PATTERNS = (
    r"(?s)/\*.*?(?:\*/|\z)|<!--.*?(?:-->|\z)|(\"{3}|'{3}).*?(?:\1|\z)",
    r"(?m)^[ \t]*+(//|--|[#*;%!])[^\n]*+(?:\n[ \t]*+\1[^\n]*+)*+",
)


def scan_licences(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] | None = None,
    *,
    min_similarity: float = 0.7,
    keywords: Sequence[str] = LICENCE_KEYWORDS,
) -> DataFrame:
    """Detect the licence of each row of ``files``, which has ``doc_id``, ``path`` and ``text``.

    The result has ``doc_id``, ``path``, the file's own ``declared_license``, the effective
    ``license``, the ``license_path`` of the file declaring it, and that notice's ``similarity``.

    If a file has several notices, a licence grant takes precedence over "all rights reserved",
    then the notice with the most matching text. If a directory has several licence files, the one
    with the highest similarity is used. Remaining ties are broken by name. A licence file that
    matches no template yields ``NOASSERTION`` and still overrides licences in parent directories.
    If no licence applies, the last four columns are null.

    Null text is treated as empty, and a file with a null path inherits nothing. Each input row
    produces one output row regardless of its id. Other columns are ignored.
    """
    templates = templates or standard_templates()
    files = files.select("doc_id", "path", F.lower(text_or_empty()).alias("text"))
    is_licence_file = F.coalesce(F.substring_index("path", "/", -1), F.lit("")).rlike(
        _LICENCE_FILE_PATTERN
    )
    file_notices = files.select(
        "doc_id",
        "path",
        is_licence_file.alias("is_licence_file"),
        _extract_notices(
            F.col("text"), is_licence_file, _expand_keywords(templates, keywords)
        ).alias("notices"),
        F.monotonically_increasing_id().alias("file"),
    )
    file_notices = materialize(file_notices, "licence-notices")
    notices = file_notices.select("file", F.explode("notices").alias("text"))
    notices = notices.withColumn("notice", F.unhex(F.md5("text")))

    template_table = _build_template_table(files.sparkSession, templates)
    distinct_notices = notices.select("notice", "text").distinct()
    matches = _match_templates(
        distinct_notices,
        template_table,
        _IdfWeights(files, file_notices.count()),
        min_similarity,
    )
    sort_key = F.struct(
        F.col("license") == ALL_RIGHTS_RESERVED, -F.col("evidence"), "license"
    )
    declared = (
        skew_join(notices.drop("text"), matches, "notice")
        .groupBy("file")
        .agg(F.min_by(F.struct("license", "similarity"), sort_key).alias("own"))
    )
    return _inherit_licences(
        file_notices.drop("notices").join(
            materialize(declared, "licences"), "file", "left"
        )
    )


class _IdfWeights:
    """Inverse document frequencies, computed over all files."""

    def __init__(self, files: DataFrame, file_count: int) -> None:
        terms = files.select(
            F.explode(F.array_distinct(_tokenize("text"))).alias("term")
        )
        self._counts = materialize(
            terms.groupBy("term").count(), "document-frequencies"
        )
        self._file_count = file_count

    def vectors(self, texts: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return each text's sparse TF-IDF vector as rows of its key, ``term`` and ``weight``."""
        terms = texts.select(*key, F.explode(_tokenize("text")).alias("term"))
        term_frequencies = terms.groupBy(*key, "term").agg(
            (1 + F.log(F.count("*"))).alias("frequency")
        )
        idf = 1 + F.log((1 + self._file_count) / (1 + F.coalesce("count", F.lit(0))))
        term_stats = skew_join(term_frequencies, self._counts, "term", "left")
        return term_stats.select(
            *key, "term", (F.col("frequency") * idf).alias("weight")
        )


def _tokenize(text: str) -> Column:
    return F.regexp_extract_all(
        F.regexp_replace(text, _VERSION_NOISE_PATTERN, " "), F.lit(_TERM_PATTERN), 0
    )


def _expand_keywords(
    templates: Mapping[str, Sequence[str]], keywords: Sequence[str]
) -> list[str]:
    """Return ``keywords`` plus the words of every template that contains none of them."""
    extra_keywords = set()
    for template_text in (
        text.lower() for texts in templates.values() for text in texts
    ):
        if not any(keyword in template_text for keyword in keywords):
            words = re.findall(
                r"[^\W_]+", re.sub(_VERSION_NOISE_PATTERN, " ", template_text)
            )
            extra_keywords.update(
                [word for word in words if not word.isdigit()] or words
            )
    return [*keywords, *sorted(extra_keywords)]


def _extract_notices(
    text: Column, is_licence_file: Column, keywords: Sequence[str]
) -> Column:
    def has_keyword(passage: Column) -> Column:
        return F.exists(
            F.lit(list(keywords)), lambda keyword: passage.contains(keyword)
        )

    paragraphs = F.split(text, _PARAGRAPH_END_PATTERN)
    text_paragraphs = F.filter(
        paragraphs, lambda paragraph: paragraph.rlike(_TERM_PATTERN)
    )
    # Paragraphs never contain a blank line, so it can delimit runs of paragraphs with keywords.
    delimited = F.transform(
        text_paragraphs, lambda part: F.when(has_keyword(part), part).otherwise("\n\n")
    )
    passages = F.concat(
        *(
            F.split(text, pattern)
            for pattern in (_LINE_END_PATTERN, _SENTENCE_END_PATTERN)
        ),
        paragraphs,
        F.split(F.array_join(delimited, " "), r" ?\n\n ?"),
        *(
            F.regexp_extract_all(text, F.lit(pattern), 0)
            for pattern in _COMMENT_BLOCK_PATTERNS
        ),
    )
    notices = F.when(has_keyword(text), F.filter(passages, has_keyword)).otherwise(
        F.array()
    )
    return F.array_union(
        notices, F.when(is_licence_file, F.array(text)).otherwise(F.array())
    )


def _build_template_table(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    pairs = [
        (name, text.lower())
        for name, texts in sorted(templates.items())
        for text in texts
    ]
    names, texts = (F.lit(list(column)) for column in zip(*pairs))
    numbered = spark.range(1, numPartitions=1).select(
        F.posexplode(texts).alias("template", "text")
    )
    return numbered.withColumn("license", names[F.col("template")])


def _match_templates(
    notices: DataFrame,
    template_table: DataFrame,
    idf: _IdfWeights,
    min_similarity: float,
) -> DataFrame:
    """Return the best ``license``, ``similarity`` and ``evidence`` for each matching ``notice``."""
    squared_weight = F.col("weight") ** 2
    normalized_weight = F.col("weight") / F.sqrt(
        F.sum(squared_weight).over(Window.partitionBy("template"))
    )
    postings = (
        idf.vectors(template_table, ["template", "license"])
        .select(
            "term",
            F.struct("template", "license", normalized_weight.alias("unit")).alias(
                "posting"
            ),
        )
        .groupBy("term")
        .agg(F.collect_list("posting").alias("postings"))
    )
    # The templates already fit in driver memory, so their postings are small enough to broadcast.
    vectors = idf.vectors(notices, ["notice"]).join(
        F.broadcast(postings), "term", "left"
    )

    notice_window = Window.partitionBy("notice")
    matched_squared_weight = F.when(F.col("postings").isNotNull(), squared_weight)
    with_norms = vectors.withColumns(
        {
            "length": F.sqrt(F.sum(squared_weight).over(notice_window)),
            "reach": F.sqrt(F.sum(matched_squared_weight).over(notice_window)),
        }
    )
    # Prune early: cosine similarity is at most the notice's norm over template terms / full norm.
    candidates = with_norms.where(F.col("reach") >= min_similarity * F.col("length"))
    dot_product = F.sum(F.col("weight") * F.col("unit"))
    # Round so that floating-point summation order does not affect ties.
    scored = (
        candidates.select("notice", "length", "weight", F.inline("postings"))
        .groupBy("notice", "template", "license")
        .agg(
            F.round(dot_product / F.max("length"), 6).alias("similarity"),
            F.round(dot_product, 6).alias("evidence"),
        )
    )
    match = F.struct("license", "similarity", "evidence")
    best_match = F.min_by(match, F.struct(-F.col("similarity"), "license")).alias(
        "best"
    )
    matches = scored.where(F.col("similarity") >= min_similarity)
    return matches.groupBy("notice").agg(best_match).select("notice", "best.*")


def _inherit_licences(files: DataFrame) -> DataFrame:
    """Resolve files without their ``own`` licence from the nearest ancestor's licence file."""
    segments = F.filter(F.split("path", "/"), lambda segment: ~segment.isin("", "."))
    files = files.withColumn(
        "folder", F.slice(segments, 1, F.greatest(F.size(segments) - 1, F.lit(0)))
    )
    declared = F.struct(
        F.coalesce("own.license", F.lit(UNRECOGNISED)).alias("license"),
        F.col("path").alias("license_path"),
        F.col("own.similarity").alias("similarity"),
    )
    sort_key = F.struct(
        -F.coalesce("own.similarity", F.lit(0.0)), "path", "own.license"
    )
    folder_licences = (
        files.where("is_licence_file")
        .groupBy(F.col("folder").alias("ancestor"))
        .agg(F.min_by(declared, sort_key).alias("granted"))
    )
    depths = F.explode(F.sequence(F.lit(0), F.size("folder"))).alias("depth")
    ancestors = files.select("folder").dropna().distinct().select("folder", depths)
    ancestors = ancestors.withColumn("ancestor", F.slice("folder", 1, F.col("depth")))
    inherited = (
        skew_join(ancestors, folder_licences, "ancestor")
        .groupBy("folder")
        .agg(F.max_by("granted", "depth").alias("inherited"))
    )
    declares_licence = F.col("own").isNotNull() | F.col("is_licence_file")
    effective = (
        F.when(declares_licence, declared)
        .otherwise(F.col("inherited"))
        .alias("effective")
    )
    resolved = skew_join(files, inherited, "folder", "left").select(
        "doc_id", "path", F.col("own.license").alias("declared_license"), effective
    )
    return resolved.select("doc_id", "path", "declared_license", "effective.*")
