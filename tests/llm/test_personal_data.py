"""PII detection tests. All addresses and numbers are synthetic."""

import hashlib
import random
import re

from clicksieve.llm import queries
from clicksieve.llm.personal_data import DISCOVERED_KIND, find_personal_data
from tests.llm import corpus


def digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    reversed_digits = digits(value)[::-1]
    checksum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 13 <= len(reversed_digits) <= 19 and checksum % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 9 <= len(digits(value)) <= 15),
}


def reference_pii_matches(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_seed_spans_match_reference_patterns(spark):
    fragments = [
        *"..@@+-- ()a😀\n",
        "1",
        "25",
        "007",
        "256",
        "1.2.3",
        "x@y.z",
        "+1 555 010 99",
    ]
    fragments += ["4111 1111 1111 1111", "0" * 13, "99999999999.1.1.1"]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(1500)]
    texts += [None, "", "a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "300.1.2.3.4"]
    for row in find_personal_data(
        corpus.documents(spark, texts), iterations=1
    ).collect():
        seed_spans = [span[:3] for span in row.spans if span.kind != DISCOVERED_KIND]
        assert seed_spans == reference_pii_matches(texts[row.doc_id]), texts[row.doc_id]


def test_high_confidence_contexts_discover_values_iteratively(spark):
    local_numbers = [f"555-01{n:02}" for n in range(30)]
    texts = [f"Please ring me on +1 202 555 0{n:03}." for n in range(300)]
    texts += [f"Ring me on {value}." for value in local_numbers] + [
        f"Pager: {value}" for value in local_numbers
    ]
    texts += ["Pager: AB-12345", "Out of nowhere, ab-12345."]
    texts += [f"See figure {n}000-17." for n in range(20)] + [
        "See figure 10.0.0.1"
    ] * 99
    docs = corpus.documents(spark, texts)

    def collect_discovered_values(iterations):
        rows = find_personal_data(docs, iterations=iterations).collect()
        spans = [(texts[row.doc_id], span) for row in rows for span in row.spans]
        return {
            text[span.start : span.end]
            for text, span in spans
            if span.kind == DISCOVERED_KIND
        }

    assert collect_discovered_values(1) == set(local_numbers)
    assert collect_discovered_values(2) == {*local_numbers, "AB-12345", "ab-12345"}


def test_handles_edge_case_rows_and_long_character_runs(spark):
    rows = [
        (1, "a@b.c"),
        (1, "a@b.c"),
        (None, "1.1.1.1"),
        (2, None),
        (3, "1.1.1.1, " * 20_000),
    ]
    rows += [
        (
            4,
            "a" * 300_000
            + " 7" * 100_000
            + " "
            + "8" * 100_000
            + " x@y"
            + ".z" * 50_000,
        )
    ]
    docs = corpus.with_conflicting_columns(corpus.table(spark, rows))
    actual = find_personal_data(docs, iterations=1).collect()
    span_counts = [(row.doc_id or 0, len(row.spans)) for row in actual]
    assert sorted(span_counts) == [(0, 1), (1, 1), (1, 1), (2, 0), (3, 20_000), (4, 1)]
    assert find_personal_data(docs.limit(0), iterations=1).collect() == []


def test_report_matches_reference_patterns(spark, medium_data):
    texts = {
        row["doc_id"]: row["text"] for row in corpus.read_rows(medium_data, "documents")
    }
    rows = queries.personal_data_report(spark, medium_data).collect()
    assert len(rows) == len(texts)
    for row in rows:
        seed_spans = reference_pii_matches(texts[row.doc_id])
        serialized = ",".join(":".join(map(str, span)) for span in seed_spans)
        assert row.base_sha256 == hashlib.sha256(serialized.encode()).hexdigest()
        assert row.spans.startswith(serialized)
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in seed_spans) for kind in REFERENCE_PATTERNS
        ]
