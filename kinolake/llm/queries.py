"""Queries that run the corpus operators with standard settings on the tables in a data directory.

Long outputs are reported as counts and SHA-256 digests, which make two runs easy to compare. Call
the operators directly for the texts, spans and token ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinolake.llm import bpe, pii, pii_patterns, secret_scan, spans
from kinolake.llm.decontamination import find_contamination
from kinolake.llm.inputs import read_table, load_standard_vocabulary
from kinolake.llm.neighbours import find_nearest_neighbours
from kinolake.llm.page_differencing import extract_main_text
from kinolake.llm.quality import co_train
from kinolake.llm.simhash import near_duplicate_groups
from kinolake.llm.substring_dedup import remove_repeated_substrings


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.where(F.col("vec_id") % 100 == 0), k=10
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the contaminated words and matched benchmark items in each document."""
    documents = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return find_contamination(documents, benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _digest(F.array_join(item_ids, ","), "items"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.coalesce(F.array_max("matches.length"), F.lit(0)).alias("longest_match"),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    documents = read_table(spark, data_dir, "documents")
    return bpe.encode(documents, load_standard_vocabulary(), round_trip=True).select(
        "doc_id",
        "n_tokens",
        _digest(F.array_join(F.col("token_ids").cast("array<string>"), " "), "ids"),
        _digest(F.col("decoded"), "decoded"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality model co-trained on labelled and unlabelled documents."""
    documents = read_table(spark, data_dir, "documents")
    return co_train(documents, read_table(spark, data_dir, "labels")).score(documents)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for credentials."""
    findings = secret_scan.scan_secrets(read_table(spark, data_dir, "documents"))
    return _build_span_report(findings, secret_scan.BASE_KINDS)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by SimHash of four-word shingles, linking those within Hamming distance 4."""
    documents = read_table(spark, data_dir, "documents")
    groups = near_duplicate_groups(documents, shingle_words=4, max_distance=4)
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-byte substrings found in earlier documents."""
    deduplicated = remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), min_length=50
    )
    removed_bytes = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        _digest(F.col("kept"), "kept"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect email addresses, IP addresses, card numbers and phone numbers in each document."""
    documents = read_table(spark, data_dir, "documents")
    model = pii.train_model(pii.label_by_patterns(documents))
    return _build_span_report(pii.find_pii(documents, model), pii_patterns.PII_KINDS)


def _build_span_report(findings: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    return findings.select(
        "doc_id",
        *(spans.count_kind("base_spans", kind).alias(f"n_{kind}") for kind in kinds),
        _digest(spans.format_spans("base_spans"), "base"),
        spans.format_spans("spans").alias("spans"),
    )


def _digest(value: Column, name: str) -> Column:
    return F.sha2(value, 256).alias(f"{name}_sha256")
