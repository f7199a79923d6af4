"""Regex- and entropy-based credential detection using only native Spark expressions.

Three patterns produce the base findings. In addition, every long run of one character class is a
candidate. A candidate is reported if the Shannon entropy of any sliding window reaches the
threshold of its class and no allow-list entry matches it. The scan needs no shuffle.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinolake.functions.binding import let
from kinolake.llm.batches import fields
from kinolake.llm.rows import select_texts
from kinolake.llm.spans import find_matches_with_offsets

BASE_KINDS = ("assign", "access", "hex")

_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_LENGTH = 12
_ACCESS_KEY = "AKIA[A-Z0-9]{14,}"
_HEX_RUN = "[0-9a-f]{16,}"


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet used by secrets, with a window size and entropy threshold (bits per character)."""

    name: str
    alphabet: str
    window: int
    threshold: float

    @property
    def candidates(self) -> str:
        return f"[{re.escape(self.alphabet)}]{{{self.window},}}"


# Smaller alphabets come first. 95% of random windows reach their class's threshold.
CHARACTER_CLASSES = (
    CharacterClass("hex", string.hexdigits, 20, 3.0),
    CharacterClass("base32", string.ascii_uppercase + "234567", 20, 3.45),
    CharacterClass("base64", string.ascii_letters + string.digits + "+/_-", 24, 3.95),
)

# High-entropy false positives. A candidate is suppressed if any pattern matches anywhere in it.
ALLOW_LIST = (
    # Single-case words and numbers, alone or delimited as in names and paths.
    r"^(?:(?:[A-Z]?[a-z]++|[A-Z]++|[0-9])[0-9]*+(?![A-Za-z])|[+/_-])++$",
    # Identifiers in camel case.
    r"^(?:[A-Z]{0,4}[a-z]{3,}+|[A-Z][a-z]{1,2}+(?=[A-Z][a-z]{3}|$)|[/_-])++[0-9]{0,4}$",
    # UUIDs, Subresource Integrity hashes, placeholders and sequential characters.
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"^sha(?:1|256|384|512)-",
    r"(?i)example|placeholder|changeme|redacted",
    r"(?i)abcdefghij|0123456789",
)


def scan_secrets(
    documents: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Return each row's ``doc_id``, ``base_spans`` (pattern findings) and ``spans`` (all findings).

    Spans are ``(kind, start, end)`` in code points, ordered by start and then by kind. An
    assignment span covers both name and value. Entropy findings have the kind ``entropy_<class>``
    and are dropped if contained in the preceding finding. The allow-list (Java regexes)
    suppresses only entropy findings.

    A null or empty text has no spans. The output has one row per input row, regardless of id.
    Other columns are ignored.
    """
    text = F.col("text")
    kinds = [
        *BASE_KINDS,
        *(f"entropy_{character_class.name}" for character_class in classes),
    ]
    matches_by_kind = [
        F.filter(
            find_matches_with_offsets(text, _ASSIGNMENT), _has_long_assigned_value
        ),
        find_matches_with_offsets(text, _ACCESS_KEY),
        find_matches_with_offsets(text, _HEX_RUN),
        *(
            _find_high_entropy_matches(text, character_class, allow_list)
            for character_class in classes
        ),
    ]
    ranked = [_with_rank(matches, rank) for rank, matches in enumerate(matches_by_kind)]

    def build_report(findings: Column) -> Column:
        base_findings = F.filter(findings, lambda span: span["rank"] < len(BASE_KINDS))
        entropy_findings = F.filter(
            _drop_nested_findings(findings),
            lambda span: span["rank"] >= len(BASE_KINDS),
        )
        return F.struct(
            _as_spans(base_findings, kinds).alias("base_spans"),
            _as_spans(F.concat(base_findings, entropy_findings), kinds).alias("spans"),
        )

    return select_texts(documents).select(
        "doc_id", fields(let(F.concat(*ranked), build_report))
    )


def peak_entropy(value: Column, character_class: CharacterClass) -> Column:
    """Return the maximum sliding-window entropy, in bits per character, of a run of the class.

    A window of ``w`` characters with counts ``c`` has entropy ``log2 w - sum(c log2 c) / w``. Each
    step changes two counts, so the counts and the sum are updated incrementally.
    """
    width = character_class.window
    alphabet = character_class.alphabet
    terms = [count * math.log2(max(count, 1)) for count in range(width + 1)]
    # term_deltas[c] is the increase in the sum when a count goes from c to c + 1.
    term_deltas = F.lit([after - before for before, after in zip(terms, terms[1:])])

    def slide_window(state: Column, step: Column) -> Column:
        counts = state["counts"]
        incoming = step["enters"]
        outgoing = step["leaves"]
        decrement = F.when(outgoing >= 0, term_deltas[counts[outgoing] - 1]).otherwise(
            0.0
        )
        delta = F.when(incoming == outgoing, 0.0).otherwise(
            term_deltas[counts[incoming]] - decrement
        )
        total = state["total"] + delta
        return F.struct(
            F.transform(
                counts,
                lambda n, i: n
                + (i == incoming).cast("int")
                - (i == outgoing).cast("int"),
            ).alias("counts"),
            total.alias("total"),
            F.when(outgoing >= 0, F.least(state["lowest"], total))
            .otherwise(total)
            .alias("lowest"),
        )

    def build_steps(symbols: Column) -> Column:
        return F.transform(
            symbols,
            lambda symbol, i: F.struct(
                symbol.alias("enters"),
                F.coalesce(F.get(symbols, i - width), F.lit(-1)).alias("leaves"),
            ),
        )

    symbols = F.transform(
        F.split(value, ""), lambda char: F.instr(F.lit(alphabet), char) - 1
    )
    initial_state = F.struct(
        F.array_repeat(F.lit(0), len(alphabet)).alias("counts"),
        F.lit(0.0).alias("total"),
        F.lit(0.0).alias("lowest"),
    )
    return F.aggregate(
        let(symbols, build_steps),
        initial_state,
        slide_window,
        lambda state: math.log2(width) - state["lowest"] / width,
    )


def _has_long_assigned_value(match: Column) -> Column:
    return (
        F.length(F.regexp_extract(match["value"], _ASSIGNMENT, 2))
        >= _MIN_ASSIGNED_LENGTH
    )


def _find_high_entropy_matches(
    text: Column, character_class: CharacterClass, allow_list: Sequence[str]
) -> Column:
    allow_pattern = "|".join(f"(?:{entry})" for entry in allow_list) or "(?!)"
    return F.filter(
        find_matches_with_offsets(text, character_class.candidates),
        lambda match: ~match["value"].rlike(allow_pattern)
        & (peak_entropy(match["value"], character_class) >= character_class.threshold),
    )


def _with_rank(matches: Column, rank: int) -> Column:
    return F.transform(
        matches,
        lambda match: F.struct(
            match["start"].alias("start"),
            F.lit(rank).alias("rank"),
            match["end"].alias("end"),
        ),
    )


def _drop_nested_findings(findings: Column) -> Column:
    """Sort findings by position and drop those contained in the preceding finding."""
    widest_first = F.transform(
        findings, lambda span: F.struct(span["start"], -span["end"], span.alias("span"))
    )
    return let(
        F.sort_array(widest_first)["span"],
        lambda spans: F.filter(
            spans,
            lambda span, i: span["end"]
            > F.coalesce(F.get(spans, i - 1)["end"], F.lit(0)),
        ),
    )


def _as_spans(findings: Column, kinds: list[str]) -> Column:
    return F.transform(
        F.sort_array(findings),
        lambda span: F.struct(
            F.lit(kinds)[span["rank"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        ),
    )
