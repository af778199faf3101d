"""Score texts by their code length under a context-tree weighting model of the corpus."""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from svframes.llm import ragged
from svframes.llm.context_trees import MAX_DEPTH, SUBTREE_DEPTH, compute_code_lengths
from svframes.llm.key_tables import HEAD_BYTES, KeyTable, sum_key_values, count_keys
from svframes.workspace import materialize, measure

CONTEXT_BYTES = 4

# This byte never occurs in valid UTF-8. It serves as the end token and pads the context at the start of a text.
_END = b"\xff"


def score_texts(
    docs: DataFrame,
    is_training: Column,
    depth: int = CONTEXT_BYTES,
    head_bytes: int = HEAD_BYTES,
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, then score the full text of every row.

    Texts are tokenized into words, with A-Z lowercased, plus one end token. The model predicts each byte of the
    space-joined tokens from the previous ``depth`` bytes and is not updated during scoring. Returns ``doc_id`` and:

    - ``score``, the log10 probability of the text, and ``bits_per_byte``, its code length per byte;
    - ``base_score``, the log10 probability under a baseline unigram model with add-one smoothing;
    - ``n_tokens``, ``n_known`` (tokens seen in training) and ``train_tokens`` (total tokens in the training texts).

    A null, empty or blank text consists of the end token only. With no training texts, each byte costs 8 bits.
    Duplicate rows are all counted and preserved, null ids are preserved, other columns are ignored, and empty input
    yields no rows.
    """
    if not SUBTREE_DEPTH <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be from {SUBTREE_DEPTH} to {MAX_DEPTH}")
    extract_ngrams = partial(_extract_byte_ngrams, depth=depth)
    train_count = F.col("learned")
    ngram_counts, ngram_stats = measure(
        count_keys(docs, is_training, extract_ngrams, "long"), distinct=F.count("*")
    )
    code_lengths = materialize(
        compute_code_lengths(ngram_counts, ngram_stats["distinct"], depth)
    )
    token_counts, train_stats = measure(
        count_keys(docs, is_training, _tokenize, "binary"),
        tokens=F.coalesce(F.sum(train_count), F.lit(0)),
        distinct=F.count_if(train_count > 0),
    )
    is_known = (train_count > 0).cast("double").alias("known")
    log_count = F.log10(train_count + 1).alias("log_count")
    unigrams = token_counts.select("key", "occurrences", is_known, log_count)
    tables = [
        KeyTable("bytes", extract_ngrams, code_lengths),
        KeyTable("tokens", _tokenize, unigrams),
    ]
    log_total = math.log10(train_stats["tokens"] + train_stats["distinct"] + 1)
    return sum_key_values(docs, tables, head_bytes).select(
        "doc_id",
        "n_tokens",
        F.col("known").cast("long").alias("n_known"),
        F.lit(train_stats["tokens"]).cast("long").alias("train_tokens"),
        (F.col("log_count") - F.col("n_tokens") * log_total).alias("base_score"),
        (F.col("bits") * -math.log10(2)).alias("score"),
        (F.col("bits") / F.col("n_bytes")).alias("bits_per_byte"),
    )


def _tokenize(texts: pa.Array) -> pa.ListArray:
    return ragged.split_words(
        pc.binary_join_element_wise(texts.cast(pa.binary()), _END, b" ")
    )


def _extract_byte_ngrams(texts: pa.Array, depth: int) -> pa.ListArray:
    """Pack each byte of the tokenized texts and the ``depth`` bytes before it into a big-endian integer."""
    data, offsets = ragged.to_bytes(
        pc.binary_join_element_wise(
            _END * 7, pc.binary_join(_tokenize(texts), b" "), b""
        )
    )
    byte_windows = np.ndarray(len(data) - 7, ">i8", data, strides=1)
    in_text = np.ones(len(byte_windows), bool)
    in_text[offsets[1:-1, None] - np.arange(1, 8)] = False
    return ragged.nest(
        (byte_windows & (256 << 8 * depth) - 1)[in_text],
        offsets - 7 * np.arange(len(offsets)),
    )
