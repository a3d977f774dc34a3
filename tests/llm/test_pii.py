"""Tests for PII detection and masking. All names, addresses and numbers are fictional."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest

from stopwise.llm import pii, queries
from stopwise.sources.tables import read_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_no_python_udfs,
    documents,
    sorted_rows,
    with_conflicting_columns,
)

WORD_PATTERN = r"(?:[^\W_]|[\u0300-\u036f])+"
REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def reference_pii_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def expected_masked_spans(texts):
    """Return (doc_id, start, end) for every word that must be masked under the default settings."""
    term_counts, entity_counts, pair_counts, candidates = (
        Counter(),
        Counter(),
        Counter(),
        [],
    )
    for doc_id, text in texts.items():
        words = [
            (word[0].lower(), *word.span())
            for word in re.finditer(WORD_PATTERN, text or "")
        ]
        spans, entities, pairs = reference_pii_spans(text), set(), set()
        for kind, start, end in spans:
            entities.add(entity := (kind, text[start:end].lower()))
            context_words = [w for w in words if w[1] < start][-10:] + [
                w for w in words if w[2] > end
            ][:10]
            pairs |= {(word[0], entity) for word in context_words}
        term_counts.update({word[0] for word in words})
        entity_counts.update(entities)
        pair_counts.update(pairs)
        candidates += [
            (doc_id, *w)
            for w in words
            if all(w[1] < a or b < w[2] for _, a, b in spans)
        ]
    risky_terms = {
        term
        for (term, entity), n in pair_counts.items()
        if 1
        + math.log(n / term_counts[term]) / math.log(len(texts) / entity_counts[entity])
        >= 0.9
    }
    return {
        (doc_id, start, end)
        for doc_id, term, start, end in candidates
        if term in risky_terms
    }


def entity_spans(row):
    return [tuple(span)[:3] for span in row.spans if span.kind != pii.TERM_KIND]


def test_entities_match_reference_patterns(spark):
    fragments = [
        "a@b.co",
        "@",
        ".",
        "_",
        "+",
        "-",
        " ",
        " ",
        "1",
        "0255",
        "256",
        "😀",
        "é",
        "\n",
    ]
    fragments += [
        "10.0.0.1",
        "4111 1111 1111 1111",
        "+1 (202) 555-0143",
        "x.y",
        "9" * 25,
    ]
    rng = random.Random(0)
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(0, 14)))) for n in range(1500)
    ]
    result = pii.sanitise(documents(spark, rows)).collect()
    assert sorted_rows((r.doc_id, entity_spans(r)) for r in result) == sorted_rows(
        (doc_id, reference_pii_spans(text)) for doc_id, text in rows
    )
    assert {span.kind for row in result for span in row.spans} >= set(
        REFERENCE_PATTERNS
    )


@pytest.mark.parametrize("everywhere", [False, True])
def test_identifying_terms_are_generalised_or_removed(spark, everywhere):
    texts = [
        "😀 Write to Zorblat of Milltown at zorblat@mail.example today",
        "The Milltown office says ZORBLAT is zorblat@mail.example"
        + " and so on" * 9
        + " Zorblat",
        *(
            f"Ask Zorblat in Milltown, zorblat@mail.example, about the lot{n}"
            for n in range(6)
        ),
        "Zorblat was away",
        "The only mention of Quux is beside 10.1.2.3",
        *(
            f"Write to the office today about mile {n}, ask in and so on"
            for n in range(200)
        ),
    ]
    result = pii.sanitise(
        documents(spark, list(enumerate(texts))), everywhere=everywhere
    )
    assert_no_python_udfs(result)
    sanitised = [row.sanitised for row in result.orderBy("doc_id").collect()]
    assert sanitised[0] == "😀 Write to [REMOVED] of mi* [REMOVED] [EMAIL] today"
    assert sanitised[1].endswith("and so on [REMOVED]")
    assert sanitised[8] == ("[REMOVED] was away" if everywhere else texts[8])
    assert sanitised[9:] == [
        "The on* [REMOVED] of [REMOVED] is [REMOVED] [IP]",
        *texts[10:],
    ]


@pytest.mark.parametrize("copies", [1, 3])
def test_removes_name_near_email_unique_to_one_text(spark, copies):
    texts = ["Write to Quux at q@mail.example"] * copies + ["Write to us at home"] * 20
    result = (
        pii.sanitise(documents(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    expected = ["Write to [REMOVED] at [EMAIL]"] * copies + texts[copies:]
    assert [row.sanitised for row in result] == expected


def test_job_masks_identifying_term_in_document_without_entities(spark, tmp_path):
    texts = ["Quux: q@mail.example"] * 8 + ["Quux was away"] + ["Nobody was away"] * 100
    documents(spark, list(enumerate(texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result = queries.personal_data(spark, str(tmp_path)).collect()
    assert [row.spans for row in sorted(result)[8:]] == ["term:0:4"] + [""] * 100


def test_context_window_is_ten_words_regardless_of_content(spark):
    cases = {
        "Jane Doe, age 34, card 4111 1111 1111 1111": "[REMOVED] [REMOVED], age 34, card [CARD]",
        "Far Near{0} 5555 5555 5555 4444{0} Last Out": "Far [REMOVED]{0} [CARD]{0} [REMOVED] Out",
        "age 4012888888881881Quux": "age [CARD][REMOVED]",
    }
    filler = " age 34 card" * 3
    texts = [text.format(filler) for text in cases] + ["age 34 or 40, no card"] * 20
    result = sorted(pii.sanitise(documents(spark, list(enumerate(texts)))).collect())
    assert [row.sanitised for row in result[:3]] == [
        text.format(filler) for text in cases.values()
    ]


def test_handles_edge_case_rows_and_pathological_regex_inputs(spark):
    pathological = [
        "7" * 200_000,
        "a" * 200_000 + "@",
        "a@" + "b." * 50_000,
        "1.2.3.4 " * 10_000,
    ]
    rows = (
        EDGE_CASE_ROWS
        + [(None, "+4111 1111 1117 a@b.co")] * 2
        + list(enumerate(pathological, 10))
    )
    docs = with_conflicting_columns(documents(spark, rows))
    masked_by_text = {
        pathological[2]: "[EMAIL].",
        pathological[3]: "[IP] " * 10_000,
        rows[-5][1]: "[PHONE] [EMAIL]",
    }
    result = pii.sanitise(docs).select("doc_id", "sanitised", "found").collect()
    assert sorted_rows(result) == sorted_rows(
        (i, masked_by_text.get(t, t), "extra") for i, t in rows
    )
    assert pii.sanitise(docs.limit(0)).count() == 0


def test_job_reports_entity_and_term_spans(spark, small_dir):
    texts = dict(
        read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    )
    result = queries.personal_data(spark, small_dir).collect()
    assert len(result) == len(texts)
    for row in result:
        expected = [
            ":".join(map(str, span)) for span in reference_pii_spans(texts[row.doc_id])
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(expected)
        assert re.findall(r"(?:email|ip|card|phone):\d+:\d+", row.spans) == expected

    masked = {
        (row.doc_id, int(start), int(end))
        for row in result
        for start, end in re.findall(r"term:(\d+):(\d+)", row.spans)
    }
    assert masked and masked == expected_masked_spans(texts)
