"""Tests for license detection. All files and copyright holders are fictional."""

import math
import textwrap
from collections import Counter

import pytest

from tests.llm.corpus import generate_text, has_python_stage
from tests.support.comparing import to_sorted_rows
from tests.support.plans import measure_shuffle_bytes
from tests.support.tables import create_df
from waystone.llm import license_templates as templates
from waystone.llm.licenses import match_templates, scan_licenses

FILES_SCHEMA = "doc_id bigint, path string, text string, license string, lines string"


def make_comment_header(text):
    return "".join(
        f"# {line}\n"
        for line in f"Copyright 2020 Jo Doe. All rights reserved.\n\n{text}".split("\n")
    )


def test_license_is_declared_or_inherited_from_nearest_directory(any_spark):
    lgpl_header = templates.GNU_HEADER.format(kind="Lesser General", version="3")
    cases = [
        (
            "a/LICENSE",
            "Copyright (c) 2020 Jo Doe\n\n" + templates.MIT,
            "MIT",
            "license_file",
            "a/LICENSE",
        ),
        ("a/x/y/deep.py", "print()", "MIT", "inherited", "a/LICENSE"),
        ("a/x/LICENSE.md", "To be decided.", "MIT", "inherited", "a/LICENSE"),
        (
            "a/v/COPYING.txt",
            templates.BSD_3_CLAUSE,
            "BSD-3-Clause",
            "license_file",
            "a/v/COPYING.txt",
        ),
        ("./a//v/lib.c", None, "BSD-3-Clause", "inherited", "a/v/COPYING.txt"),
        (
            "a/v/own.py",
            make_comment_header(templates.APACHE_HEADER) + generate_text(1, 99),
            "Apache-2.0",
            "header",
            "a/v/own.py",
        ),
        (
            "b/two.py",
            make_comment_header(templates.BSD_2_CLAUSE),
            "BSD-2-Clause",
            "header",
            "b/two.py",
        ),
        (
            "b/license.py",
            make_comment_header(lgpl_header),
            "LGPL-3.0",
            "header",
            "b/license.py",
        ),
        (
            "b/long",
            generate_text(2, 90_000) + "\nLicenced under CC BY-NC 4.0",
            "CC-BY-NC-4.0",
            "header",
            "b/long",
        ),
        (
            "b/closed",
            "Copyright © Jo Doe. All rights reserved.",
            templates.ALL_RIGHTS_RESERVED,
            "header",
            "b/closed",
        ),
        (
            "ab/story",
            "The pilot had lost the licence under the seat.",
            None,
            "none",
            None,
        ),
    ]
    result_df = scan_licenses(
        create_df(
            any_spark,
            FILES_SCHEMA,
            [(n, *file[:2], "x", "x") for n, file in enumerate(cases)],
        )
    )
    assert to_sorted_rows(result_df, "doc_id", "license", "origin", "declared_in") == [
        (n, *f[2:]) for n, f in enumerate(cases)
    ]
    assert not has_python_stage(result_df)


def test_detects_every_template_in_single_line_and_wrapped_headers(spark):
    files = [(-1, "LICENSE", templates.MIT)]
    expected = [(-1, "MIT", 1.0, "license_file")]
    for name, template_text in templates.TEMPLATES:
        for width in (len(template_text), 28, 12):
            header = textwrap.fill(template_text, width, break_long_words=False)
            text = f"the {generate_text(1, 9)} of the\n{header}\nof the {generate_text(2, 9)}"
            expected.append((len(files), name, 1.0, "header"))
            files.append((len(files), "notes.txt", text))
    result_df = scan_licenses(create_df(spark, FILES_SCHEMA, files))
    assert (
        to_sorted_rows(result_df, "doc_id", "license", "similarity", "origin")
        == expected
    )


@pytest.mark.parametrize("min_similarity", [0.2, 0.6, 1.0])
def test_custom_template_scan_matches_brute_force_search(spark, min_similarity):
    custom_templates = [
        ("A", "free to use and free to share"),
        ("B", "ask us before you copy"),
        ("C", "gemeinfrei"),
    ]
    notices = [
        "Gemeinfrei",
        "share",
        "ask\nus\n\n\n\n#\nbefore\nyou\ncopy",
        "one two three four five ask\nus before you copy",
        "ask us\nin writing and in time\nbefore you copy",
        "copy you\nbefore us ask",
        "nothing at all",
    ]
    doc_lines = [
        f"{generate_text(1, 9)}\n{notice}\n{generate_text(2, 9)}".split("\n")
        for notice in notices
    ]
    passages = [
        (f"{n} {start} {end}", "\n".join(lines[start : end + 1]))
        for n, lines in enumerate(doc_lines)
        for end in range(len(lines))
        for start in range(end + 1)
    ]
    matches_df = match_templates(
        create_df(spark, "key string, passage string", passages),
        custom_templates,
        min_similarity,
    )
    best_matches = {
        int(row.key.split()[0]): row[1:]
        for row in matches_df.orderBy("similarity").collect()
    }
    files_df = create_df(
        spark,
        FILES_SCHEMA,
        [(n, "notes.txt", "\n".join(lines)) for n, lines in enumerate(doc_lines)],
    )
    actual = to_sorted_rows(
        scan_licenses(files_df, custom_templates, min_similarity),
        "doc_id",
        "license",
        "similarity",
    )
    assert best_matches and actual == [
        (n, *best_matches.get(n, (None, None))) for n in range(len(doc_lines))
    ]


def test_distinct_texts_are_not_shuffled(spark):
    files = [
        (n, "notes.txt", f"Released under the MIT License.\n{generate_text(n, 4000)}")
        for n in range(100)
    ]
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: scan_licenses(create_df(spark, FILES_SCHEMA, files))
    )
    assert shuffle_bytes < sum(len(text) for *_, text in files) / 2


def test_handles_edge_case_files_and_empty_input(spark):
    files = [
        (None, "LICENSE-MIT", templates.MIT),
        (None, "LICENSE-ISC", templates.ISC),
        *[(1, "twice", "")] * 2,
        (2, None, "SPDX-License-Identifier: GPL-2.0"),
        (3, "", "text"),
        (None, None, None),
    ]
    expected = [
        (1, "ISC"),
        (1, "ISC"),
        (2, "GPL-2.0"),
        (3, "ISC"),
        (None, "ISC"),
        (None, "MIT"),
        (None, None),
    ]
    assert (
        to_sorted_rows(
            scan_licenses(create_df(spark, FILES_SCHEMA, files)), "doc_id", "license"
        )
        == expected
    )
    assert scan_licenses(create_df(spark, FILES_SCHEMA, [])).count() == 0


def test_sparse_cosine_similarity_matches_dense_reference(spark):
    custom_templates = [
        ("A", "free to use and free to share"),
        ("B", "not free to share"),
        ("C", "use at your own risk"),
    ]
    passages = [
        "free to use",
        "share share share at your risk",
        "never ever free to share",
    ]

    def count_terms(text):
        return Counter([*text.split(), *zip(text.split(), text.split()[1:])])

    def compute_tfidf(text):
        doc_freqs = Counter(
            term
            for _, template_text in custom_templates
            for term in count_terms(template_text)
        )
        weights = {
            t: (1 + math.log(n)) * (1 + math.log(4 / (1 + doc_freqs[t])))
            for t, n in count_terms(text).items()
        }
        return Counter(
            {
                term: weight / math.hypot(*weights.values())
                for term, weight in weights.items()
            }
        )

    matches = to_sorted_rows(
        match_templates(
            create_df(spark, "key int, passage string", enumerate(passages)),
            custom_templates,
            0,
        )
    )
    for passage, (_, name, similarity) in zip(passages, matches, strict=True):
        cosines = [
            (
                sum(
                    w * compute_tfidf(text)[term]
                    for term, w in compute_tfidf(passage).items()
                ),
                n,
            )
            for n, text in custom_templates
        ]
        assert (similarity, name) == pytest.approx(max(cosines), abs=1e-6)
