"""Test PII spans against reference regexes, and disclosure on hand-built cases. All personal data is synthetic."""

import math
import random
import re

from svframes.llm import jobs
from svframes.llm.privacy import sanitise
from svframes.llm.spans import Rule
from tests.llm.corpus import (
    write_input_tables,
    frame,
    read_input_rows,
    make_edge_case_rows,
    span_report,
    sort_rows,
)


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    luhn_checksum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(text)))
    )
    return 14 <= len(extract_digits(text)) <= 19 and luhn_checksum % 10 == 0


BASE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def find_base_spans(text):
    matches = (
        (kind, match)
        for kind, (pattern, _) in BASE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span())
        for kind, match in matches
        if BASE_DETECTORS[kind][1](match[0])
    ]


def sanitised(spark, texts, **options):
    docs = frame(spark, list(enumerate(texts)))
    result = sanitise(docs, **options).collect()
    assert sort_rows(tuple(row.doc) for row in result) == sort_rows(
        map(tuple, docs.collect())
    )
    return [row.sanitised for row in sorted(result, key=lambda row: row.doc.doc_id)]


def test_base_spans_match_reference_regexes(spark, small, tmp_path):
    rng = random.Random(6)
    fragments = [
        " ",
        *"a b.c @ @x.y + - _ . ( ) 0 1 25 007 256 1.2. 4111 0000000 +1 é \U0001f600".split(),
    ]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(600)] + [
        "a@b.c+d@e.f",
        "1.2.3.999.4.5.6.7",
    ]
    rows = make_edge_case_rows(texts) + read_input_rows(
        small, "documents", "doc_id", "text"
    )
    actual = jobs.personal_data_spans(
        spark, write_input_tables(tmp_path, documents=rows)
    ).collect()
    expected = [
        span_report(doc_id, find_base_spans(text), list(BASE_DETECTORS))
        for doc_id, text in rows
    ]
    assert sort_rows(tuple(row)[:-1] for row in actual) == sort_rows(expected)
    assert all(
        sum(report[column_index] for report in expected) > 10
        for column_index in range(1, 5)
    )
    for row in actual:
        spans = [span.split(":") for span in row.spans.split(",") if span]
        base_spans = [
            (kind, int(start), int(end))
            for kind, start, end in spans
            if kind in BASE_DETECTORS
        ]
        assert (
            span_report(row.doc_id, base_spans, list(BASE_DETECTORS)) == tuple(row)[:-1]
        )
    assert any("generalised" in row.spans for row in actual)


def test_disclosing_terms_are_generalised_or_removed_throughout_document(spark):
    background_texts = [
        f"please write to the zimbabwe office {letter}"
        for letter in "abcdefghijklmnopqrst"
    ]
    padding = " the" * 40
    pii_text = f"﻿please write to Zimmermann Quibble: qu@example.org{padding} Zimmermann faraway"
    result = sanitised(spark, [pii_text, None, "", *background_texts])
    assert result == [
        f"﻿please write to Zim* [REMOVED]: [EMAIL]{padding} Zim* [REMOVED]",
        None,
        "",
        *background_texts,
    ]


def test_term_entity_cooccurrence_ignores_distance(spark):
    # The name appears in all four documents containing the address, but is adjacent to it in only one.
    gaps = [" ", *[" the " * 100] * 3]
    texts = [f"Quibble{gap}qu@example.org" for gap in gaps] + ["the"] * 20
    assert sanitised(spark, texts)[:4] == [f"[REMOVED]{gap}[EMAIL]" for gap in gaps]


def test_disclosure_matches_brute_force_over_entity_term_pairs(spark):
    rng, threshold = random.Random(8), 0.7
    words = [
        prefix + suffix
        for prefix in ("ab", "cde", "fgh", "ijk", "lmn")
        for suffix in "opqrstuvwxyz"
    ]
    addresses = [f"192.0.2.{n}" for n in range(25)]
    weights = [1 / rank for rank in range(1, len(words) + 1)]
    docs = [
        (
            rng.choices(words, weights, k=4),
            rng.sample(addresses, rng.choice([0, 0, 1, 3])),
        )
        for _ in range(60)
    ]

    def discloses_entity(pattern, address):
        entity_doc_ids = {
            doc_id
            for doc_id, (_, doc_addresses) in enumerate(docs)
            if address in doc_addresses
        }
        term_doc_ids = {
            doc_id
            for doc_id, (terms, _) in enumerate(docs)
            if any(re.fullmatch(pattern, term) for term in terms)
        }
        information_content = math.log(len(docs) / len(entity_doc_ids))
        return (
            1
            + math.log(len(entity_doc_ids & term_doc_ids) / len(term_doc_ids))
            / information_content
            >= threshold
        )

    def sanitise_term(term, doc_addresses):
        disclosed_addresses = [
            address for address in doc_addresses if discloses_entity(term, address)
        ]
        if any(
            len(term) <= 3 or discloses_entity(term[:3] + ".+", address)
            for address in disclosed_addresses
        ):
            return "[REMOVED]"
        return term[:3] + "*" if disclosed_addresses else term

    gap = " " * 100
    expected = [
        gap.join(
            [sanitise_term(term, doc_addresses) for term in terms]
            + ["[IP]"] * len(doc_addresses)
        )
        for terms, doc_addresses in docs
    ]
    assert all(marker in "".join(expected) for marker in ("*", "[REMOVED]"))
    assert (
        sanitised(
            spark,
            [gap.join(terms + doc_addresses) for terms, doc_addresses in docs],
            max_disclosure=threshold,
        )
        == expected
    )


def test_long_address_list_is_scored_without_truncation(spark):
    text = (
        " ".join(f"user{n}@example.org" for n in range(10_000)) + " " * 100 + "Quibble"
    )
    assert sanitised(spark, [text, "other"]) == [
        " ".join(["[EMAIL]"] * 10_000) + " " * 100 + "[REMOVED]",
        "other",
    ]


def test_max_disclosure_is_fraction_of_entity_information_content(spark):
    # The entity appears in 1 of 16 documents (4 bits); "harbour" appears in 2, so it discloses 3 of those bits.
    texts = ["harbour 192.0.2.1", "harbour", *["other"] * 14]
    assert sanitised(spark, texts, max_disclosure=0.76)[:2] == [
        "harbour [IP]",
        "harbour",
    ]
    assert sanitised(spark, texts, max_disclosure=0.74)[:2] == [
        "[REMOVED] [IP]",
        "harbour",
    ]


def test_handles_long_runs_overlapping_spans_and_many_entities(spark):
    long_runs = [
        "7" * 200_000 + ".1",
        "a" * 200_000 + " @",
        "+1" + " " * 100_000,
        "1 " * 100_000,
    ]
    texts = [
        "x@" + "a." * 50_000 + "org",
        "\U0001f600 192.0.2.1, " * 5000,
        "+1 4111 1111 11@example.org!",
        *long_runs,
    ]
    assert sanitised(spark, texts) == [
        "[EMAIL]",
        "\U0001f600 [IP], " * 5000,
        "[PHONE][EMAIL]!",
        *long_runs,
    ]


def test_custom_entity_in_every_document_is_masked_without_removing_terms(spark):
    assert (
        sanitised(spark, ["rare gout"] * 2, rules=[Rule("illness", "gout")])
        == ["rare [ILLNESS]"] * 2
    )


def test_plan_has_no_python_udfs_and_empty_input_returns_no_rows(spark):
    result_df = sanitise(frame(spark, []))
    assert result_df.isEmpty()
    assert not re.search(
        "Python|Arrow|Pandas", result_df._jdf.queryExecution().analyzed().toString()
    )
