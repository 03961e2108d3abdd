"""Tests for license detection and inheritance. All files and authors are synthetic."""

import math
import textwrap
from collections import Counter

import pytest
from pyspark.sql import functions as F

from opsglass.llm import licenses
from opsglass.llm.license_templates import (
    LICENSE_NAMES,
    NOTICES,
    ALL_RIGHTS_RESERVED,
    default_templates,
)
from opsglass.llm.licenses import scan_licenses
from tests.comparing import assert_rows, collect_rows
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS

FILE_SCHEMA = "doc_id long, repo string, path string, text string"


def make_source_with_header(notice: str) -> str:
    lines = [
        "Copyright 2020 Nobody Inc. All rights reserved.",
        "",
        *textwrap.wrap(" ".join(notice.split()), 60),
    ]
    return "".join(f"# {line}\n" for line in lines) + "\nprint('hello')\n"


def test_identifies_licenses_in_headers_spdx_tags_and_footers(frame):
    cases = [
        (make_source_with_header(notice), license_id)
        for license_id, notice in NOTICES.items()
    ]
    cases += [
        (f"// SPDX-License-Identifier: {license_id}\nint x;", license_id)
        for license_id in LICENSE_NAMES
    ]
    cases += [
        (f"Some text. It is released under the {names[0]}.", license_id)
        for license_id, names in LICENSE_NAMES.items()
    ]
    cases += [
        (f"{LONG_TEXT}\nLicenced under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
        ("Copyright 1999 Nobody. All Rights Reserved.", ALL_RIGHTS_RESERVED),
        ("They lost their driving license at MIT last year, without permission.", None),
        ("This work is licensed under the Frobnicator Community License.", None),
    ]
    files_df = frame(
        FILE_SCHEMA, [(n, "r", f"{n}.txt", text) for n, (text, _) in enumerate(cases)]
    )
    assert_rows(
        scan_licenses(files_df).select("doc_id", "license"),
        [(n, license_id) for n, (_, license_id) in enumerate(cases)],
    )


def test_detects_every_template_as_header_and_ignores_bare_numbers(spark, frame):
    cases = [
        (f"# {' '.join(text.split())}\n\nprint('hello')\n", license_id, 1.0, "stated")
        for license_id, text in collect_rows(default_templates(spark))
    ]
    cases += [
        (text, "MIT", 1.0, "inherited")
        for text in ("steps = [\n  0, 1,\n]", "## v3.0\n\nFaster startup.")
    ]
    file_rows = [(n, "r", f"{n}.py", text) for n, (text, *_) in enumerate(cases)]
    result_df = scan_licenses(
        frame(FILE_SCHEMA, [*file_rows, (-1, "r", "LICENSE", NOTICES["MIT"])])
    ).filter("doc_id >= 0")
    expected = [(n, *outcome) for n, (_, *outcome) in enumerate(cases)]
    assert_rows(result_df.select("doc_id", "license", "score", "origin"), expected)


def test_custom_templates_match_without_legal_keywords(frame):
    clauses = [
        "Share this freely.",
        "Never sell copies.",
        "Name its makers.",
        "Send back fixes.",
    ]
    templates = [("Short", "Do as you please"), ("Long", " ".join(clauses))]
    texts = [f"{LONG_TEXT}\nDo as you please.", "\n\n".join([*clauses, LONG_TEXT])]
    files_df = frame(
        FILE_SCHEMA, [(n, "r", f"{n}.txt", text) for n, text in enumerate(texts)]
    )
    result_df = scan_licenses(files_df, frame("license string, text string", templates))
    assert_rows(
        result_df.select("doc_id", "license", "score"),
        [(0, "Short", 1.0), (1, "Long", 1.0)],
    )


def test_passage_filter_does_not_change_results(frame, monkeypatch):
    fillers = "ash birch cedar elm fir hazel larch oak".split()
    texts = [
        " ".join([*[names[-1]] * repeats, *fillers[:padding]])
        for names in LICENSE_NAMES.values()
        for repeats in (1, 3)
        for padding in range(len(fillers))
    ]
    files_df = frame(
        FILE_SCHEMA, [(n, "r", f"{n}.txt", text) for n, text in enumerate(texts)]
    )
    rows_with_filter = collect_rows(scan_licenses(files_df))
    monkeypatch.setattr(
        licenses, "_passage_filter", lambda *_: lambda passage: F.lit(True)
    )
    assert_rows(scan_licenses(files_df), rows_with_filter)


def test_files_inherit_license_from_nearest_directory_in_same_repo(frame, no_broadcast):
    file_tree = {
        ("a", "LICENSE"): (NOTICES["MIT"], "MIT", None),
        ("a", "src/deep/er/main.py"): ("", "MIT", "LICENSE"),
        ("a", "src/license.py"): ("import os", "MIT", "LICENSE"),
        ("a", "lib/COPYING.txt"): (NOTICES["GPL-2.0"], "GPL-2.0", None),
        ("a", "./lib//x/y.c"): (None, "GPL-2.0", "lib/COPYING.txt"),
        ("a", "lib/own.c"): (
            make_source_with_header(NOTICES["Apache-2.0"]),
            "Apache-2.0",
            None,
        ),
        ("a", "library/z.c"): ("", "MIT", "LICENSE"),
        ("a", "vendor/Licence.md"): ("Ask us first.", "NOASSERTION", None),
        ("a", "vendor/v.c"): ("", "NOASSERTION", "vendor/Licence.md"),
        ("a", None): ("", None, None),
        ("b", "src/main.py"): ("", None, None),
        (None, "LICENSE-MIT"): ("MIT License", "MIT", None),
        (None, "LICENSE-ISC"): ("ISC License", "ISC", None),
        (None, "tie.c"): ("", "ISC", "LICENSE-ISC"),
    }
    result_df = scan_licenses(
        frame(
            FILE_SCHEMA,
            [(1, *file_key, text) for file_key, (text, _, _) in file_tree.items()],
        )
    )
    expected = [(*file_key, *outcome) for file_key, (_, *outcome) in file_tree.items()]
    assert_rows(result_df.select("repo", "path", "license", "license_path"), expected)


def test_score_equals_tf_idf_cosine_similarity(frame):
    templates = {"A": "license to use use and share", "B": "license to look"}
    notice = "a license to use use use it"

    def count_terms(text):
        words = text.split()
        return Counter([*words, *zip(words, words[1:])])

    def compute_unit_vector(text):
        doc_freqs = {
            term: sum(term in count_terms(template) for template in templates.values())
            for term in count_terms(text)
        }
        tf_idf = {
            term: (1 + math.log(n)) * (1 + math.log(3 / (1 + doc_freqs[term])))
            for term, n in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*tf_idf.values())
            for term, weight in tf_idf.items()
        }

    cosine = sum(
        weight * compute_unit_vector(templates["A"]).get(term, 0)
        for term, weight in compute_unit_vector(notice).items()
    )
    templates_df = frame("license string, text string", list(templates.items()))
    result_df = scan_licenses(
        frame(FILE_SCHEMA, [(1, "r", "f", notice)]), templates_df, min_score=0.1
    )
    assert collect_rows(result_df.select("license", "score")) == [
        ("A", pytest.approx(cosine, abs=1e-6))
    ]


def test_handles_edge_case_rows(odd_documents, no_documents):
    def scan_documents(documents_df):
        return scan_licenses(
            documents_df.withColumns({"repo": F.col("source"), "path": F.col("lang")})
        )

    assert_rows(
        scan_documents(odd_documents).select("doc_id", "license"),
        [(doc_id, None) for doc_id, _ in EDGE_CASE_ROWS],
    )
    assert_rows(scan_documents(no_documents), [])
