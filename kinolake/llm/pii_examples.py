"""Training examples for the tagger: snippets of labelled text and synthetic augmentations.

A corpus contains few PII formats and hardly any hard negatives, such as numbers that resemble PII.
Synthetic values of both types are therefore inserted into its snippets. None is real personal data.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator, Sequence

from kinolake.llm.pii_patterns import Span

SNIPPET_LENGTH = 72

Example = tuple[str, list[Span]]

# Template placeholders: # is a digit, B a byte, W a word and X a hexadecimal digit.
_PII_TEMPLATES = {
    "email": [
        "W@W.com",
        "W.W@W.org",
        "W_W##@W.W.net",
        "W.##@W#.W.com",
        "W-W@W-W.co.uk",
        "W+W@W.de",
        "W [at] W [dot] com",
        "W.W(at)W.org",
    ],
    "ip": ["B.B.B.B", "B.B.B.B", "B.B.B.B", "B[.]B[.]B[.]B"],
    "card": [
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
    ],
    "phone": [
        "+# (###) ###-####",
        "+## ## #### ####",
        "+## # ## ## ## ##",
        "+#-###-###-####",
        "+###########",
        "(###) ###-####",
        "###-###-####",
    ],
}
_NON_PII_TEMPLATES = [
    *("#" * digits for digits in range(1, 7)),
    *(
        "#.#",
        "#.#.",
        "v#.##.#",
        "##.##.####",
        "####-##-##",
        "##/##/####",
        "####-####",
        "##:##",
    ),
    *(
        "$#,###.##",
        "#,###,###",
        "##%",
        "+##",
        "(####)",
        "[##]",
        "# + ## = ##",
        "##, ##, ##",
    ),
    *(
        "@W",
        "W @ W",
        "W.W",
        "www.W.com",
        "W://W.org/W/###",
        "W_W",
        "W-W",
        "W (W)",
        "W##",
    ),
    *('W = "' + "X" * digits + '"' for digits in (16, 32, 40)),
    "X" * 40,
]
_PLACEHOLDER_RE = re.compile("[#BWX]")
_FALLBACK_WORDS = (
    "alex brown contact example info kim lee mail office post sam smith".split()
)
_NOISE_CHARS = string.ascii_letters + string.punctuation + " \t\n" * 4 + "éßж中…€"


def extract_snippets(
    text: str, spans: Sequence[Span], max_spans: int, num_random: int = 2
) -> Iterator[Example]:
    """Yield snippets around up to ``max_spans`` spans, plus ``num_random`` at random positions.

    Span offsets are relative to each snippet.
    """
    rng = random.Random(len(text))
    starts = [
        start - rng.randint(0, max(SNIPPET_LENGTH - (end - start), 0))
        for _, start, end in rng.sample(spans, min(len(spans), max_spans))
    ]
    starts += [rng.randint(-SNIPPET_LENGTH // 2, len(text)) for _ in range(num_random)]
    for start in starts:
        yield _slice_example(
            text, spans, max(min(start, len(text) - SNIPPET_LENGTH // 2), 0)
        )


def augment_examples(
    examples: Sequence[Example], count: int, seed: int
) -> list[Example]:
    """Generate ``count`` snippets with synthetic PII, hard negatives or noise inserted."""
    rng = random.Random(seed)
    background_texts = [text for text, spans in examples if not spans and " " in text]
    background_texts.append(" ".join(_FALLBACK_WORDS))
    words = [
        word for text in background_texts for word in text.split() if word.isalpha()
    ]

    def fill_placeholder(placeholder: re.Match) -> str:
        if placeholder[0] == "W":
            return rng.choice(words if rng.random() < 0.7 else _FALLBACK_WORDS)[:12]
        if placeholder[0] == "B":
            return str(rng.randrange(rng.choice([10, 256, 256, 256])))
        return rng.choice(
            string.digits if placeholder[0] == "#" else string.hexdigits[:16]
        )

    def generate_example() -> Example:
        text = rng.choice(background_texts)
        kind = rng.choice([*_PII_TEMPLATES, None, None, None])
        if kind or rng.random() < 0.85:
            value = _PLACEHOLDER_RE.sub(
                fill_placeholder,
                rng.choice(_PII_TEMPLATES.get(kind, _NON_PII_TEMPLATES)),
            )
        else:
            alphabet = rng.sample(_NOISE_CHARS, rng.choice([1, 3, len(_NOISE_CHARS)]))
            value = "".join(rng.choices(alphabet, k=rng.randint(1, SNIPPET_LENGTH)))
        insert_at = (
            text.rfind(" ", 0, rng.randint(0, max(SNIPPET_LENGTH - len(value), 0))) + 1
        )
        prefix = text[:insert_at] + rng.choice(
            ["", "", "", "", "", "", "(", "<", '"', ": ", "\n"]
        )
        suffix = (
            rng.choice([*" " * 4, ". ", ", ", ".\n", ") ", "> ", '" '])
            + text[insert_at:]
        )
        spans = [Span(kind, len(prefix), len(prefix) + len(value))] if kind else []
        return _slice_example(
            prefix + value + (suffix if rng.random() < 0.95 else ""), spans, 0
        )

    return [generate_example() for _ in range(count)]


def _slice_example(text: str, spans: Sequence[Span], start: int) -> Example:
    end = start + SNIPPET_LENGTH
    return text[start:end], [
        Span(span.kind, max(span.start, start) - start, min(span.end, end) - start)
        for span in spans
        if span.start < end and span.end > start
    ]
