"""Detect and mask PII using a character-level BiLSTM-CRF combined with exact patterns.

The model is trained on a bounded sample of labelled spans. Inference then runs over the whole
corpus inside Spark tasks, in overlapping fixed-size windows that are decoded independently. Spans
from all windows of a text are merged, so a span may cross any number of window boundaries.
"""

from __future__ import annotations

import string
import unicodedata
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinolake.llm.batches import (
    chunked_udf,
    fields,
    offsets,
    concat_ranges,
    to_struct_array,
    find_true_runs,
)
from kinolake.llm.pii_examples import (
    SNIPPET_LENGTH,
    Example,
    extract_snippets,
    augment_examples,
)
from kinolake.llm.pii_patterns import PII_KINDS, Span, find_pattern_spans
from kinolake.llm.rows import bounded_sample, text_or_empty, select_texts
from kinolake.llm.spans import SPANS_TYPE
from kinolake.llm.tagger import Tagger

_SPAN_LIST_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_CHUNK_BYTES = 2**22
_WINDOW_BATCH_SIZE = 1024

# The vocabulary is ASCII. Other characters map to a representative of their Unicode category.
_UNICODE_CATEGORY_TO_ASCII = {
    "Lu": "E",
    "L": "e",
    "M": "e",
    "Nd": "0",
    "Z": " ",
    "Pd": "-",
}
_SYMBOL_CLASSES = [
    string.ascii_letters,
    string.digits,
    string.whitespace,
    *"@.+-",
    "([",
    ")]",
]


def find_pii(documents: DataFrame, model: PiiModel) -> DataFrame:
    """Return each row's ``doc_id``, pattern matches (``base_spans``) and all detected ``spans``.

    ``spans`` adds the model's predictions, except those covered by base spans. Spans are
    ``(kind, start, end)`` in code points, ordered by kind and start. Null or empty text has none.
    Each input row produces one output row regardless of its id. Other columns are ignored.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        base_spans, all_spans = (
            pa.array(lists, _SPAN_LIST_TYPE) for lists in model.find(texts.to_pylist())
        )
        return to_struct_array(base_spans=base_spans, spans=all_spans)

    detect_udf = chunked_udf(
        detect_batch,
        f"struct<base_spans: {SPANS_TYPE}, spans: {SPANS_TYPE}>",
        _CHUNK_BYTES,
    )
    return select_texts(documents).select("doc_id", fields(detect_udf("text")))


def mask_pii(documents: DataFrame, model: PiiModel) -> DataFrame:
    """Replace PII in ``text`` with placeholders such as ``[EMAIL]``, keeping all rows and columns.

    Overlapping spans become one placeholder. Texts without PII, including nulls, are unchanged.
    For masked texts, ``n_chars`` is updated if the column exists.
    """

    def mask_batch(texts: pa.Array) -> pa.Array:
        values = texts.to_pylist()
        return pa.array(
            map(_mask_spans, values, model.find(values)[1]),
            pa.string(),
            size=len(values),
        )

    masked = chunked_udf(mask_batch, "string", _CHUNK_BYTES)(text_or_empty())
    updates = {"text": F.coalesce(masked, "text")}
    if "n_chars" in documents.columns:
        updates["n_chars"] = F.coalesce(F.length(masked), "n_chars")
    return documents.withColumns(updates)


def label_by_patterns(documents: DataFrame, max_documents: int = 4_000) -> DataFrame:
    """Return ``text`` and pattern-matched ``spans`` for up to ``max_documents`` documents.

    Use these weak labels when human labels are unavailable. Checksums are ignored so that the
    model also learns to detect mistyped card numbers.
    """

    def label_batch(texts: pa.Array) -> pa.Array:
        spans = [
            find_pattern_spans(text, checksums=False) for text in texts.to_pylist()
        ]
        return pa.array(spans, _SPAN_LIST_TYPE)

    sample = bounded_sample(select_texts(documents), max_documents, "doc_id", "text")
    return (
        sample.select("text")
        .distinct()
        .withColumn("spans", chunked_udf(label_batch, SPANS_TYPE)("text"))
    )


def train_model(
    labelled: DataFrame,
    *,
    max_snippets: int = 8_000,
    spans_per_text: int = 50,
    made_up_snippets: int = 20_000,
    steps: int = 500,
    hidden_size: int = 10,
    seed: int = 0,
) -> PiiModel:
    """Train on rows of ``text`` and ``spans``, which may include kinds the patterns do not cover.

    Spark extracts snippets around up to ``spans_per_text`` spans and at random offsets in each
    text. At most ``max_snippets`` are used, plus ``made_up_snippets`` synthetic examples, so empty
    input still yields a usable model. Null texts, null lists and incomplete spans count as empty.
    """

    def extract_batch(texts: pa.Array, labels: pa.Array) -> pa.Array:
        examples = [
            list(
                extract_snippets(
                    text.as_py(), [Span(**span) for span in spans or ()], spans_per_text
                )
            )
            for text, spans in zip(texts, labels.to_pylist())
        ]
        return pa.array(
            examples,
            pa.list_(pa.struct({"text": pa.string(), "spans": _SPAN_LIST_TYPE})),
        )

    valid_spans = F.filter(
        F.col("spans").cast(SPANS_TYPE),
        lambda s: s["kind"].isNotNull() & (s["start"] < s["end"]),
    )
    extract_udf = F.arrow_udf(
        extract_batch, f"array<struct<text: string, spans: {SPANS_TYPE}>>"
    )
    snippets = labelled.select(F.inline(extract_udf(text_or_empty(), valid_spans)))
    sample = snippets.orderBy(F.xxhash64("text", "spans")).limit(max_snippets).collect()
    examples = [(text, [Span(*span) for span in spans]) for text, spans in sample]
    examples += augment_examples(examples, made_up_snippets, seed)
    return PiiModel.fit(examples, steps, hidden_size, seed)


@dataclass(frozen=True)
class PiiModel:
    """A trained BIO tagger. Tag ``2k + 1`` begins a span of kind ``k``; ``2k + 2`` continues it.

    A window is a ``core`` with a ``margin`` of context on each side. A span needs at least
    ``min_length`` characters, with tags that outscore "outside" by ``min_evidence`` on average.
    """

    tagger: Tagger
    kinds: tuple[str, ...]
    core: int = 448
    margin: int = 32
    min_length: int = 7
    min_evidence: float = 1.0

    @classmethod
    def fit(
        cls, examples: Sequence[Example], steps: int, hidden_size: int, seed: int
    ) -> PiiModel:
        extra_kinds = {span.kind for _, spans in examples for span in spans} - set(
            PII_KINDS
        )
        kinds = (*PII_KINDS, *sorted(extra_kinds))
        symbols = _encode_characters(
            "".join(text.ljust(SNIPPET_LENGTH) for text, _ in examples)
        )
        tags = np.zeros((SNIPPET_LENGTH, len(examples)), np.int8)
        for column, (_, spans) in enumerate(examples):
            for kind, start, end in spans:
                tags[start:end, column] = 2 * kinds.index(kind) + 2
                tags[start, column] -= 1
        classes = np.zeros(128, int)
        for class_id, chars in enumerate(_SYMBOL_CLASSES, 1):
            classes[list(chars.encode())] = class_id
        tagger = Tagger.untrained(classes, 2 * len(kinds) + 1, 6, hidden_size, seed)
        return cls(
            tagger.trained(symbols.reshape(-1, SNIPPET_LENGTH).T, tags, steps, seed),
            kinds,
        )

    def find(self, texts: Sequence[str]) -> tuple[list[list[Span]], list[list[Span]]]:
        """Return the pattern spans per text, and the combined pattern and model spans per text."""
        base_spans = [find_pattern_spans(text) for text in texts]
        all_spans = []
        for matched, predicted in zip(base_spans, self.tag(texts)):
            covered = {
                position for _, start, end in matched for position in range(start, end)
            }
            new_spans = [
                span
                for span in predicted
                if not covered.issuperset(range(span.start, span.end))
            ]
            all_spans.append(
                sorted(
                    matched + new_spans, key=lambda s: (self.kinds.index(s.kind), s[1:])
                )
            )
        return base_spans, all_spans

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the model's predicted spans for each text."""
        proposals: list[list[tuple]] = [[] for _ in texts]
        for text_index, *proposal in self._proposals(texts):
            proposals[text_index].append(proposal)
        return [
            list(self._reconcile(sorted(text_proposals)))
            for text_proposals in proposals
        ]

    def _proposals(
        self, texts: Sequence[str]
    ) -> Iterator[tuple[int, int, int, str, float]]:
        """Yield ``(text_index, start, end, kind, evidence)`` per span in or across a window's core."""
        window_size = self.core + 2 * self.margin
        lengths = np.array([len(text) for text in texts], np.int64)
        window_counts = -(-lengths // self.core)
        padded_lengths = window_counts * self.core + 2 * self.margin
        stream = "".join(
            (" " * self.margin + text).ljust(n)
            for text, n in zip(texts, padded_lengths)
        )
        windows = sliding_window_view(
            _encode_characters(stream.ljust(window_size)), window_size
        )
        text_indices = np.repeat(np.arange(len(texts)), window_counts)
        window_offsets = concat_ranges(0, window_counts) * self.core
        positions = offsets(padded_lengths)[text_indices] + window_offsets
        for batch_start in range(0, len(text_indices), _WINDOW_BATCH_SIZE):
            batch = windows[positions[batch_start : batch_start + _WINDOW_BATCH_SIZE]]
            for window, start, end, kind, evidence in self._decode(batch):
                if start < self.margin + self.core and end > self.margin:
                    text_index = text_indices[batch_start + window]
                    offset = window_offsets[batch_start + window] - self.margin
                    start = max(start + offset, 0)
                    end = min(end + offset, lengths[text_index])
                    if start < end:
                        yield text_index, int(start), int(end), kind, evidence

    def _decode(
        self, windows: np.ndarray
    ) -> Iterator[tuple[int, int, int, str, float]]:
        window_size = windows.shape[1]
        scores = self.tagger.emissions(np.ascontiguousarray(windows.T, np.intp))
        tags = self.tagger.best_tags(scores).T.ravel()
        kinds = (tags - 1) >> 1
        is_start = (tags & 1).astype(bool)
        is_start[1:] |= kinds[1:] != kinds[:-1]
        is_start[::window_size] = True
        for start, end in zip(*find_true_runs(tags > 0, np.flatnonzero(is_start))):
            window = start // window_size
            positions = np.arange(start, end) % window_size
            evidence = (
                scores[positions, tags[start:end], window]
                - scores[positions, 0, window]
            )
            yield window, positions[0], positions[-1] + 1, self.kinds[
                kinds[start]
            ], float(evidence.mean())

    def _reconcile(self, proposals: list[tuple]) -> Iterator[Span]:
        """Merge overlapping proposals, choosing the kind with the highest total evidence."""
        index = 0
        while index < len(proposals):
            start, end, votes, total_length = *proposals[index][:2], Counter(), 0
            while index < len(proposals) and proposals[index][0] < end:
                span_start, span_end, kind, evidence = proposals[index]
                votes[kind] += evidence * (span_end - span_start)
                index = index + 1
                end = max(end, span_end)
                total_length = total_length + span_end - span_start
            if (
                end - start >= self.min_length
                and votes.total() >= self.min_evidence * total_length
            ):
                yield Span(votes.most_common(1)[0][0], start, end)


def _encode_characters(text: str) -> np.ndarray:
    """Encode each character as an ASCII code. Digits map to "0", as only their pattern matters."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    lookup = np.arange(max(codes.max(initial=0) + 1, 128)).astype(np.uint8)
    lookup[list(string.digits.encode())] = ord("0")
    for code in np.unique(codes[codes >= 128]):
        category = unicodedata.category(chr(code))
        lookup[code] = ord(
            _UNICODE_CATEGORY_TO_ASCII.get(category)
            or _UNICODE_CATEGORY_TO_ASCII.get(category[0], "*")
        )
    return lookup[codes]


def _mask_spans(text: str, spans: list[Span]) -> str | None:
    """Replace each span with a placeholder. Return ``None`` if there are no spans."""
    parts, position = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span.start):
        if start >= position:
            parts += [text[position:start], f"[{kind.upper()}]"]
        position = max(position, end)
    return "".join([*parts, text[position:]]) if spans else None
