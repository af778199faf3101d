"""Test context-tree weighting against a recursive reference implementation."""

import math
import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from svframes.llm import jobs
from svframes.llm.language_model import score_texts
from tests.llm.corpus import (
    write_input_tables,
    frame,
    lowercase_words,
    make_edge_case_rows,
    generate_prose,
    collect_sorted,
    sort_rows,
)


def iter_bit_contexts(text, depth):
    """Yield (bit prefix of the current byte, context with the most recent byte first, next bit) for each bit."""
    data = b"\xff" * depth + b" ".join(
        [*(word.encode() for word in lowercase_words(text)), b"\xff"]
    )
    for offset in range(depth, len(data)):
        bits = f"{data[offset]:08b}"
        for bit_index in range(8):
            yield bits[:bit_index], data[offset - depth : offset][::-1], int(
                bits[bit_index]
            )


def log_weighted(events, depth):
    """Return the log probability of (context, bit) events under the weighted context tree."""
    bit_counts = [0, 0]
    node_log_prob = 0.0
    children = defaultdict(list)
    for context, bit in events:
        node_log_prob += math.log((bit_counts[bit] + 0.5) / (sum(bit_counts) + 1))
        bit_counts[bit] += 1
        children[context[:1]].append((context[1:], bit))
    if not depth:
        return node_log_prob
    low, high = sorted(
        [
            node_log_prob,
            sum(log_weighted(child, depth - 1) for child in children.values()),
        ]
    )
    return high + math.log((1 + math.exp(low - high)) / 2)


@pytest.mark.parametrize(("depth", "head_bytes"), [(2, 1 << 20), (4, 400)])
def test_scores_match_recursive_context_tree_weighting(spark, depth, head_bytes):
    training_texts = ["the cat sat", "The cat  ran", "the rat sat on the mat", "né"]
    texts = [*training_texts, "the mat ran", "\U0001f600 unseen", None]
    events_by_prefix = defaultdict(list)
    for prefix, context, bit in (
        step for text in training_texts for step in iter_bit_contexts(text, depth)
    ):
        events_by_prefix[prefix].append((context, bit))

    def compute_expected_score(text):
        steps = (
            (events_by_prefix[prefix], (context, bit))
            for prefix, context, bit in iter_bit_contexts(text, depth)
        )
        return sum(
            log_weighted([*history, event], depth) - log_weighted(history, depth)
            for history, event in steps
        ) / math.log(10)

    scored_df = score_texts(
        frame(spark, list(enumerate(texts))),
        F.col("doc_id") < len(training_texts),
        depth,
        head_bytes,
    )
    assert dict(collect_sorted(scored_df, "doc_id", "score")) == pytest.approx(
        dict(enumerate(map(compute_expected_score, texts))), rel=1e-9
    )


def token_scores(rows, is_training):
    tokenized_docs = [(doc_id, [*lowercase_words(text), None]) for doc_id, text in rows]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if is_training(doc_id)
        for token in tokens
    )
    total = counts.total()
    for doc_id, tokens in tokenized_docs:
        base_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        yield doc_id, len(tokens), sum(
            token in counts for token in tokens
        ), total, base_score


def test_token_counts_cover_all_training_texts(spark, tmp_path):
    rng = random.Random(4)
    rows = make_edge_case_rows(
        [
            *(generate_prose(rng, 40) for _ in range(120)),
            generate_prose(rng, 60_000),
            "x" * 200_000,
        ]
    )
    scored_rows = jobs.language_model_scores(
        spark, write_input_tables(tmp_path, documents=rows)
    ).collect()

    def is_held_out(doc_id):
        return None if doc_id is None else zlib.crc32(str(doc_id).encode()) % 7 == 2

    assert all(
        row.held_out is is_held_out(row.doc_id) and -math.inf < row.score < 0
        for row in scored_rows
    )
    actual = sort_rows(
        (row.doc_id, row.n_tokens, row.n_known, row.train_tokens, row.base_score)
        for row in scored_rows
    )
    assert actual == [
        pytest.approx(row)
        for row in sort_rows(
            token_scores(rows, lambda doc_id: is_held_out(doc_id) is False)
        )
    ]


def test_rare_keys_are_joined_and_shuffled_text_needs_more_bits_per_byte(spark):
    rng = random.Random(5)
    rows = list(enumerate(generate_prose(rng, 100) for _ in range(61)))
    rows.append((61, "".join(rng.sample(rows[60][1], len(rows[60][1])))))
    scored_rows = score_texts(
        frame(spark, rows), F.col("doc_id") < 60, head_bytes=2000
    ).collect()
    actual = sort_rows(tuple(row)[:5] for row in scored_rows)
    assert actual == [
        pytest.approx(row)
        for row in sort_rows(token_scores(rows, lambda doc_id: doc_id < 60))
    ]
    bits_per_byte = {row.doc_id: row.bits_per_byte for row in scored_rows}
    assert bits_per_byte[60] < 2 and bits_per_byte[61] > 6


def test_untrained_model_scores_eight_bits_per_byte(spark):
    scored_df = score_texts(frame(spark, [(1, "ab"), (2, "")]), F.lit(False))
    assert collect_sorted(
        scored_df, "doc_id", "n_known", "base_score", "bits_per_byte"
    ) == [(1, 0, 0, 8), (2, 0, 0, 8)]
    assert score_texts(frame(spark, []), F.lit(True)).isEmpty()
