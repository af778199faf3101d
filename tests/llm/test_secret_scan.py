"""Test the trigram-indexed secret scan against reference regexes. All credentials are synthetic."""

import random
import re

import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from svframes.llm import jobs
from svframes.llm.secret_scan import (
    FORMAT_RULES,
    RULES,
    build_index,
    find_secrets,
    search_index,
)
from svframes.llm.spans import Rule
from svframes.llm.trigram_queries import ANY_TEXT, Clause, build_trigram_query
from tests.llm.corpus import (
    write_input_tables,
    frame,
    read_input_rows,
    make_edge_case_rows,
    collect_sorted,
    span_report,
    sort_rows,
)

KINDS = ["assign", "access", "hex"]
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def find_base_spans(text):
    text = text or ""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(ASSIGNMENT_PATTERN, text)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    return spans + [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]


def satisfies(query, text: str) -> bool:
    if isinstance(query, bytes):
        return query in text.encode().lower()
    return (all if query.needs_all else any)(
        satisfies(part, text) for part in query.parts
    )


def test_base_spans_match_full_scan(spark, small, tmp_path):
    rng = random.Random(3)
    fragments = "token ToKeN ſecret api_key APIKEY passwd = : ' \" AKIA QQQQQQQQ 0123456789ab abc é \U0001f600".split()
    texts = ["".join(rng.choices([*fragments, " "], k=25)) for _ in range(400)]
    texts += ["token: token: abcdefgh", "f" * 300_000, "é token=abcdef " * 20_000]
    rows = make_edge_case_rows(texts) + read_input_rows(
        small, "documents", "doc_id", "text"
    )
    result_df = jobs.secret_spans(spark, write_input_tables(tmp_path, documents=rows))
    assert collect_sorted(result_df.drop("spans")) == sort_rows(
        span_report(doc_id, find_base_spans(text), KINDS) for doc_id, text in rows
    )


def test_detects_known_secret_formats(spark):
    secrets = [
        "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----",
        "ghp_" + "X" * 36,
        "xoxb-" + "X" * 12,
        "sk_live_" + "X" * 16,
        "AIza" + "X" * 35,
        "eyJxxx.eyJxxx.xxx",
        "Bearer " + "X" * 20,
        "://user:made-up@",
    ]
    rows = [
        (doc_id, f"\U0001f600 {secret} end") for doc_id, secret in enumerate(secrets)
    ]
    spans_by_doc_id = {
        row.doc_id: row.spans for row in find_secrets(frame(spark, rows)).collect()
    }
    for doc_id, (rule, secret) in enumerate(zip(FORMAT_RULES, secrets, strict=True)):
        assert [
            (span.kind, span.start, span.end, span.value)
            for span in spans_by_doc_id[doc_id]
        ] == [(rule.kind, 2, 2 + len(secret), secret)]


def test_saved_index_contains_all_trigrams_and_supports_new_rules(spark, tmp_path):
    rows = make_edge_case_rows(["ab", "c", "Ticket-77", "ticket-"])
    build_index(frame(spark, rows), shard_bytes=40).write.parquet(
        str(tmp_path / "index")
    )
    index_df = spark.read.parquet(str(tmp_path / "index"))
    for shard in index_df.collect():
        expected = {}
        for position, document in enumerate(shard.documents):
            data = document.text.encode().lower()
            for trigram in {data[i : i + 3] for i in range(len(data) - 2)}:
                expected.setdefault(int.from_bytes(trigram), []).append(position)
        assert shard.postings == expected
    result_df = search_index(index_df, [Rule("ticket", "Ticket-[0-9]+")])
    assert collect_sorted(result_df.select("doc_id", F.size("spans"))) == sort_rows(
        (doc_id, int(text == "Ticket-77")) for doc_id, text in rows
    )


def test_only_rules_without_trigrams_fall_back_to_full_scan(spark):
    index_df = build_index(frame(spark, [(1, "token=" + "a" * 24)]))
    no_postings_df = index_df.withColumn(
        "postings", F.map_filter("postings", lambda key, _: key < 0)
    )
    assert [
        span.kind for span in search_index(no_postings_df, RULES[:3]).first().spans
    ] == ["hex"]


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(frame(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("pattern", "query"),
    [
        ("AKIA[A-Z]+", Clause(True, (b"aki", b"kia"))),
        ("ab[cd]", Clause(False, (b"abc", b"abd"))),
        ("abc.*xyz", Clause(True, (b"abc", b"xyz"))),
        ("abc|x", ANY_TEXT),
        ("(abc)?x", ANY_TEXT),
        ("ab[^c]", ANY_TEXT),
        ("[0-9a-f]{24,}", ANY_TEXT),
    ],
)
def test_builds_expected_trigram_query(pattern, query):
    assert build_trigram_query(pattern) == query


PATTERNS = st.recursive(
    st.sampled_from(
        ["a", "b", "Ab", "abc", "é", "[ab]", "[^a]", "[a-c]", ".", "(?=a)", "(?<!b)"]
    ),
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=4).map("".join),
        st.lists(inner, min_size=2, max_size=3).map(
            lambda parts: f"({'|'.join(parts)})"
        ),
        st.builds(
            "(?:{}){}".format,
            inner,
            st.sampled_from(["?", "*", "+", "{2}", "{1,3}", "{4}"]),
        ),
    ),
    max_leaves=6,
)


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@for_all(PATTERNS, st.randoms(use_true_random=True))
def test_every_regex_match_satisfies_trigram_query(pattern, rng):
    query = build_trigram_query(pattern)
    for _ in range(50):
        for match in re.finditer(
            pattern, "".join(rng.choices(["a", "b", "Ab", "abc", "é"], k=8))
        ):
            assert satisfies(query, match[0])
