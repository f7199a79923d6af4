"""Tests for TF-IDF licence matching and licence inheritance in a synthetic directory tree."""

import math
import re
from collections import Counter

import pyarrow as pa
import pytest

from kinolake.llm import licences
from kinolake.llm.licence_templates import ALL_RIGHTS_RESERVED, standard_templates
from kinolake.llm.licences import UNRECOGNISED, scan_licences
from tests.llm.support import EDGE_CASE_ROWS, make_df, runs_python
from tests.support import rows_of

MIT = "Released under the MIT License."
APACHE_HEADER = """# Copyright 2020 Somebody. All rights reserved.
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.

def main(): pass"""
BSD = "Copyright 1999 Somebody\n\n" + standard_templates()["BSD-3-Clause"][0].replace(
    ". ", ".\n\n"
)


def scan(spark, rows, *templates, **options):
    files_df = make_df(
        spark, rows, doc_id=pa.int64(), path=pa.string(), text=pa.string()
    )
    return scan_licences(files_df, *templates, **options)


def test_detects_declared_and_inherited_licences(spark, corpus):
    cases = [
        ("a/LICENSE", MIT, "MIT", "a/LICENSE"),
        ("a/x.py", "code", "MIT", "a/LICENSE"),
        ("/a//./b/c/d/x.py", None, "MIT", "a/LICENSE"),
        ("a/b/own.py", APACHE_HEADER, "Apache-2.0", "a/b/own.py"),
        ("a/b/license.py", "def check(): pass", "MIT", "a/LICENSE"),
        ("a/lib/COPYING.txt", BSD, "BSD-3-Clause", "a/lib/COPYING.txt"),
        (
            "a/lib/deep/x.c",
            "A driving licence is a card.",
            "BSD-3-Clause",
            "a/lib/COPYING.txt",
        ),
        ("a/library/x.c", "", "MIT", "a/LICENSE"),
        ("a/odd/Licence.md", "Ask the author first.", UNRECOGNISED, "a/odd/Licence.md"),
        ("a/odd/x.c", "", UNRECOGNISED, "a/odd/Licence.md"),
        ("ab/x.c", "", None, None),
        ("t/LICENSE-1", "Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0", "t/LICENSE-1"),
        ("t/LICENSE-2", "Licensed under CC BY 4.0.", "CC-BY-4.0", "t/LICENSE-2"),
        ("t/x", "", "CC-BY-NC-4.0", "t/LICENSE-1"),
        ("u/1", "// SPDX-License-Identifier: GPL-2.0\nint x;", "GPL-2.0", "u/1"),
        (
            "u/2",
            f"{corpus[2][1]} Licensed under GPLv3. {corpus[3][1]}",
            "GPL-3.0",
            "u/2",
        ),
        ("u/3", f"{corpus[2][1]}\nAll rights reserved.", ALL_RIGHTS_RESERVED, "u/3"),
        (None, MIT, "MIT", None),
        (None, "code", None, None),
    ]
    result = scan(spark, [(1, path, text) for path, text, *_ in cases])
    expected = Counter((path, *licence_fields) for path, _, *licence_fields in cases)
    assert rows_of(result, "path", "license", "license_path") == expected


def test_scores_full_headers_and_detects_every_template(spark):
    templates = standard_templates()
    cases = [
        ("GPLv3", "GPL-3.0"),
        ("# LGPL 2.1\ncode", "LGPL-2.1"),
        ("CC0 1.0", "CC0-1.0"),
    ]
    cases += [(text, name) for name, texts in templates.items() for text in texts]
    for name in ("BSD-2-Clause", "BSD-3-Clause"):
        paragraphs = re.split(r"(?<=[.:]) ", " ".join(templates[name][0].split()))
        headers = [
            "\n\n".join(paragraphs) + "\n",
            "# " + "\n#\n# ".join(paragraphs),
            "/* " + "\n *\n * ".join(paragraphs) + " */",
            "// " + "\n//\n// ".join(paragraphs).replace("copyright holder", "author"),
        ]
        cases += [(f"{header}\nint x;", name) for header in headers]
    result = scan(spark, [(n, f"src/{n}.c", text) for n, (text, _) in enumerate(cases)])
    expected = Counter((n, name) for n, (_, name) in enumerate(cases))
    assert rows_of(result, "doc_id", "declared_license") == expected


def test_similarity_matches_reference_tfidf_cosine(spark):
    templates = {"A": ["licence to copy and to share"], "B": ["licence to read only"]}
    texts = [
        "licence to copy",
        "licence to read and read only this",
        "to and to",
        "licence x y z",
    ]
    doc_freq = Counter(word for text in texts for word in set(text.split()))

    def tfidf(text):
        weights = {
            word: (1 + math.log(n))
            * (1 + math.log((1 + len(texts)) / (1 + doc_freq[word])))
            for word, n in Counter(re.findall(r"\w+", text)).items()
        }
        return {
            word: weight / math.hypot(*weights.values())
            for word, weight in weights.items()
        }

    def cosine_similarity(text, template):
        return sum(
            weight * tfidf(template).get(word, 0)
            for word, weight in tfidf(text).items()
        )

    rows = [(n, f"{n}.txt", text) for n, text in enumerate(texts)]
    result = (
        scan(spark, rows, templates, min_similarity=0.5).orderBy("doc_id").collect()
    )
    assert [(row.declared_license, row.similarity) for row in result] == [
        ("A", round(cosine_similarity(texts[0], *templates["A"]), 6)),
        ("B", round(cosine_similarity(texts[1], *templates["B"]), 6)),
        (None, None),
        (None, None),
    ]


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS], ids=["empty", "odd"])
def test_handles_edge_cases_without_python_udfs(spark, monkeypatch, rows):
    dfs, materialize = [], licences.materialize
    monkeypatch.setattr(
        licences, "materialize", lambda *a: dfs.append(a[0]) or materialize(*a)
    )
    files = [(doc_id, "x/y", text) for doc_id, text in rows] + [
        (0, "LICENSE", MIT)
    ] * len(rows[:2])
    result = scan(spark, files)
    assert rows_of(result, "doc_id", "license") == Counter(
        (row[0], "MIT") for row in files
    )
    assert not any(map(runs_python, [*dfs, result]))
