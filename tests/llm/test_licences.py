"""Tests for licence detection. The copyright holders and the in-house licence are fictional."""

import hashlib
import itertools
import random
import re
import textwrap
from importlib.resources import files

import pytest

from stopwise.llm import licence_texts, licences, queries
from stopwise.sources.tables import from_rows, read_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_no_python_udfs,
    documents,
    sorted_rows,
    with_conflicting_columns,
)

MIT = licence_texts.MIT
BSD = licence_texts.BSD.format(third_clause=licence_texts.BSD_THIRD_CLAUSE)


def collect_licence_matches(spark, texts, catalogue=None):
    result = licences.scan_licences(documents(spark, list(enumerate(texts))), catalogue)
    return result.orderBy("doc_id").collect()


def test_full_text_match_ignores_formatting_but_rejects_rewording(spark):
    cases = {
        f"The MIT License (MIT)\n\nCopyright (c) 2031 Ada Example\n{MIT}": "MIT",
        "© Ada Example\r\n" + MIT.upper().replace("\n", "\r\n"): "MIT",
        textwrap.indent(textwrap.fill(MIT, 23), " * "): "MIT",
        MIT.replace("sublicense", "sub-licence")
        .replace('"', "”")
        .replace(" and ", " & "): "MIT",
        "Copyright 2031 Example\nAll rights reserved.\n"
        + BSD.replace("1.", "*"): "BSD-3-Clause",
        BSD.replace("COPYRIGHT HOLDER ", "COPYRIGHT\nOWNER ").replace(
            "2.", "(b)"
        ): "BSD-3-Clause",
        licence_texts.BSD.format(third_clause=""): "BSD-2-Clause",
        MIT.replace("free of charge", "for a fee"): None,
        MIT + "It shall be used for good only.": None,
    }
    assert [row.licence for row in collect_licence_matches(spark, list(cases))] == list(
        cases.values()
    )


def test_identifies_long_licences_by_full_text(spark):
    def read_licence(licence):
        return (
            files("stopwise.llm")
            .joinpath(f"full_licences/{licence}.txt")
            .read_text("utf-8")
        )

    by_terms = {
        "public_domain": ["CC0-1.0", "Unlicense"],
        "permissive": ["Apache-2.0", "CC-BY-3.0"],
        "share_alike": [
            "LGPL-2.1",
            "LGPL-3.0",
            "MPL-2.0",
            "CC-BY-SA-3.0",
            "CC-BY-SA-4.0",
        ],
        "copyleft": ["GPL-2.0", "GPL-3.0"],
    }
    cases = {
        read_licence(name): (name, terms)
        for terms, names in by_terms.items()
        for name in names
    }
    apache = read_licence("Apache-2.0")
    for variant in (
        apache.split("APPENDIX")[0],
        apache.replace("[yyyy]", "2031 Ada Example"),
    ):
        cases[variant] = cases[apache]
    assert [
        (row.licence, row.terms) for row in collect_licence_matches(spark, list(cases))
    ] == list(cases.values())


def test_embedded_notices_resolve_to_strictest_terms(spark):
    header = textwrap.indent(licence_texts.APACHE_HEADER, "# ", lambda line: True)
    texts = [
        f"{header}\nprint('hello')",
        "Prose.\nReleased under the MIT licence!\nLicensed under CC BY-NC 4.0.",
        "It was never released under the MIT License.",
    ]
    assert [
        (row.licence, row.licences, row.terms)
        for row in collect_licence_matches(spark, texts)
    ] == [
        (None, ["Apache-2.0"], "permissive"),
        (None, ["CC-BY-NC-4.0", "MIT"], "restricted"),
        (None, [], "unknown"),
    ]


def test_stripping_copyright_notice_preserves_surrounding_text(spark):
    single_line_mit = " ".join(MIT.split())
    reserved = "LicenseRef-All-Rights-Reserved"
    cases = {
        "Copyright 2020 Foo Ltd. All rights reserved.": (None, [reserved], "reserved"),
        "© 2020 Foo\nAll rights reserved.": (None, [reserved], "reserved"),
        "Prose.\nCopyright 2020 Foo. Licensed under CC BY-NC 4.0. Ask us for more.": (
            None,
            ["CC-BY-NC-4.0"],
            "restricted",
        ),
        f"Copyright (c) 2020 J. R. Foo, Inc. and affiliates. {single_line_mit}": (
            "MIT",
            ["MIT"],
            "permissive",
        ),
        f"MIT License Copyright (c) 2020 Foo {single_line_mit}": (
            "MIT",
            ["MIT"],
            "permissive",
        ),
        f"Copyright 2020 Foo,\n Bar and Baz. All rights\n reserved.{MIT}": (
            "MIT",
            ["MIT"],
            "permissive",
        ),
        "© 2020 Foo\nReleased under MIT. Enjoy.\n© Bar\nAll rights reserved.": (
            None,
            ["MIT"],
            "permissive",
        ),
        "(C) 2020 Foo, all rights reserved. Released under MIT": (
            "MIT",
            ["MIT"],
            "permissive",
        ),
        "Copyright 2020 Foo. We hope that not all rights reserved matter.": (
            None,
            [],
            "unknown",
        ),
    }
    result = collect_licence_matches(spark, list(cases))
    assert [(row.licence, row.licences, row.terms) for row in result] == list(
        cases.values()
    )
    assert (
        result[-1].digest
        == hashlib.sha256(b"wehopethatnotallrightsreservedmatter").hexdigest()
    )


def test_detects_licences_in_comments_and_multi_licence_documents(spark):
    comment = textwrap.indent(f"Copyright 2020 Foo\n{MIT}", "# ", lambda line: True)
    texts = [
        f"#!/bin/sh\n{comment}echo hello",
        f"Parts:\n{' '.join(BSD.split())}\nand{MIT}" * 200,
    ]
    assert [
        (row.licence, row.licences) for row in collect_licence_matches(spark, texts)
    ] == [
        (None, ["MIT"]),
        (None, ["BSD-3-Clause", "MIT"]),
    ]


def test_matches_clauses_that_name_the_copyright_holder(spark):
    def substitute_holder(text):
        return re.sub(
            r"(?i)the\s+(copyright\s+holders?|author)\b", "Ada B. Example, Inc.", text
        )

    single_author_bsd = licence_texts.BSD.format(
        third_clause=licence_texts.BSD_THIRD_CLAUSE_SINGLE_AUTHOR
    )
    cases = {
        substitute_holder(BSD): "BSD-3-Clause",
        substitute_holder(single_author_bsd).replace(
            " AND CONTRIBUTORS", ""
        ): "BSD-3-Clause",
        substitute_holder(
            licence_texts.ISC.format(condition=licence_texts.ISC_CONDITION)
        ): "ISC",
        substitute_holder(single_author_bsd).replace("may not be", "may be"): None,
    }
    assert [row.licence for row in collect_licence_matches(spark, list(cases))] == list(
        cases.values()
    )


def test_matches_any_contiguous_span_of_lines_and_sentences(spark, monkeypatch):
    rng = random.Random(0)

    def random_words(n_words):
        return [
            rng.choice(["ab", "c", "déf", "Licence", "license", "77x"])
            for _ in range(n_words)
        ]

    def format_randomly(words):
        separators = [
            " ",
            " ",
            ", ",
            ". ",
            "\n",
            "\r\n * ",
            "\n\n",
            "\nCopyright 2031 Ada Example\n",
        ]
        return "".join(
            rng.choice([word, word.upper()]) + rng.choice(separators) for word in words
        )

    def split_segments(text):
        normalised = (
            text.replace("Copyright 2031 Ada Example", "")
            .lower()
            .replace("licence", "license")
        )
        return [
            "".join(filter(str.isalnum, segment))
            for segment in re.split(r"\n|\. ", normalised)
        ]

    licence_words = [random_words(n) for n in (3, 3, 4, 5, 8, 13, 40)]
    entries = [
        (f"L{n}", "permissive", " ".join(words))
        for n, words in enumerate(licence_words)
    ]
    name_by_text = {
        "".join(split_segments(text)): name for name, _, text in reversed(entries)
    }
    texts = [
        format_randomly(
            random_words(n % 3 * 9)
            + rng.choice(licence_words)[n % 7 == 0 :]
            + random_words(n % 2 * 9)
        )
        for n in range(300)
    ]
    expected = []
    for segments in map(split_segments, texts):
        spans = {
            "".join(segments[a:b])
            for a, b in itertools.combinations(range(len(segments) + 1), 2)
        }
        digest = hashlib.sha256("".join(segments).encode()).hexdigest()
        expected.append(
            (
                digest,
                name_by_text.get("".join(segments)),
                sorted(name_by_text[s] for s in spans & set(name_by_text)),
            )
        )
    assert 60 < sum(bool(matches) for _, _, matches in expected) < 240

    catalogue = from_rows(spark, entries, "licence string, terms string, text string")
    for limit in (licences.MAX_BROADCAST_DIGESTS, 0):
        monkeypatch.setattr(licences, "MAX_BROADCAST_DIGESTS", limit)
        assert [
            (r.digest, r.licence, r.licences)
            for r in collect_licence_matches(spark, texts, catalogue)
        ] == expected


def test_empty_catalogue_returns_unknown_terms(spark):
    catalogue = from_rows(spark, [], "licence string, terms string, text string")
    assert [row.terms for row in collect_licence_matches(spark, [MIT], catalogue)] == [
        "unknown"
    ]


def test_custom_catalogue_handles_duplicates_and_nulls(spark):
    entries = [
        ("B", "house", "Ours."),
        ("A", "house", "OURS"),
        ("C", "x", None),
        (None, "x", "Hi"),
    ]
    catalogue = from_rows(spark, entries, "licence string, terms string, text string")
    result = collect_licence_matches(spark, ["ours", "", "hi", MIT], catalogue)
    assert [(row.licence, row.terms) for row in result] == [("A", "house")] + [
        (None, "unknown")
    ] * 3


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_returns_one_result_per_edge_case_row(spark, rows):
    result = licences.scan_licences(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    empty_digest = hashlib.sha256(b"").hexdigest()
    assert sorted_rows(
        (r.doc_id, r.digest == empty_digest, r.terms) for r in result
    ) == sorted_rows(
        (doc_id, not (text or "").strip(), "unknown") for doc_id, text in rows
    )


def test_job_detects_all_notices_in_sample_corpus(spark, small_dir):
    scanned = queries.licence_scan(spark, small_dir)
    assert_no_python_udfs(scanned)
    docs_with_notice = read_table(spark, small_dir, "documents").filter(
        "text RLIKE '(?i)licen|reserved'"
    )
    detected_ids = scanned.filter("terms != 'unknown'").select("doc_id").collect()
    assert detected_ids and sorted(detected_ids) == sorted(
        docs_with_notice.select("doc_id").collect()
    )
