"""Test encoding, decoding and token counts against Hugging Face Tokenizers and SentencePiece."""

import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers

from svframes.llm import bpe, jobs
from svframes.llm.merges import MergeTable
from svframes.llm.tables import resolve_vocabulary_path
from svframes.llm.token_counts import count_tokens, read_piece_counter
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    write_input_tables,
    frame,
    read_input_rows,
    make_edge_case_rows,
    collect_sorted,
    sha256,
    sort_rows,
)

WORD_FILE = resolve_vocabulary_path(None, jobs.WORD_VOCABULARY)
PIECE_FILE = resolve_vocabulary_path(None, jobs.PIECE_VOCABULARY)


@pytest.fixture(scope="module")
def hard_texts():
    rng = random.Random(8)
    chars = "".join(filter(None, EDGE_CASE_TEXTS))
    random_texts = [
        "".join(rng.choices(chars, k=rng.randrange(60))) for _ in range(300)
    ]
    repetitive_texts = [
        unit * n
        for unit in ("a", " ", "ab", "!", "-=", "\n", "漢")
        for n in (2, 3, 5, 17, 255, 256, 257, 700)
    ]
    return [
        *random_texts,
        *repetitive_texts,
        "".join(rng.choices("etaoin", k=50_000)),
        "word " * 100_000,
    ]


def test_encoding_and_decoding_match_reference_tokenizer(
    spark, small, tmp_path, hard_texts
):
    reference_tokenizer = tokenizers.Tokenizer.from_file(WORD_FILE)
    rows = make_edge_case_rows(hard_texts) + read_input_rows(
        small, "documents", "doc_id", "text"
    )

    def build_expected_row(doc_id, text):
        ids = reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        return (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(reference_tokenizer.decode(ids, skip_special_tokens=False)),
        )

    result_df = jobs.bpe_round_trip(spark, write_input_tables(tmp_path, documents=rows))
    assert collect_sorted(result_df) == sort_rows(
        build_expected_row(*row) for row in rows
    )


def test_encoding_matches_reference_for_first_two_unicode_planes():
    chars = [
        chr(code_point)
        for code_point in range(0x20000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        " ".join(f"a{char}̣b" for char in chars[i : i + 64])
        for i in range(0, len(chars), 64)
    ]
    expected = tokenizers.Tokenizer.from_file(WORD_FILE).encode_batch(
        texts, add_special_tokens=False
    )
    actual = bpe.WordBpe(WORD_FILE).encode(pa.array(texts)).to_pylist()
    assert [
        f"{ord(text[1]):x}"
        for text, ids, encoding in zip(texts, actual, expected)
        if ids != encoding.ids
    ] == []


def test_token_counts_match_sentencepiece(spark, small, tmp_path, hard_texts):
    reference_tokenizer = sentencepiece.SentencePieceProcessor(model_file=PIECE_FILE)
    rows = make_edge_case_rows(
        [*hard_texts, " ".join("a" * 4096), " ".join("a" * 4097)]
    )
    rows += read_input_rows(small, "documents", "doc_id", "text")
    expected_counts = (
        (
            doc_id,
            len((text or "").encode()),
            len(reference_tokenizer.encode(text or "")),
        )
        for doc_id, text in rows
    )
    result_df = jobs.token_counts(spark, write_input_tables(tmp_path, documents=rows))
    assert collect_sorted(result_df) == sort_rows(
        (*row, row[2] > 4096) for row in expected_counts
    )


@pytest.mark.parametrize("length", [12, 400])
def test_merges_apply_in_rank_order_with_non_monotonic_ranks(length):
    rng = random.Random(length)
    merges = {
        (a, b): (rng.randrange(6), rng.randrange(5))
        for a in range(5)
        for b in range(5)
        if rng.random() < 0.5
    }

    def apply_merges(word):
        while candidates := [
            (merges[pair][0], i)
            for i, pair in enumerate(zip(word, word[1:]))
            if pair in merges
        ]:
            i = min(candidates)[1]
            word = [*word[:i], merges[word[i], word[i + 1]][1], *word[i + 2 :]]
        return word

    words = [rng.choices(range(5), k=rng.randrange(length)) for _ in range(40)]
    merge_table = MergeTable(
        (*pair, *rank_and_symbol) for pair, rank_and_symbol in merges.items()
    )
    symbols, offsets = merge_table.merge(
        np.array(sum(words, [])), np.cumsum([0, *map(len, words)])
    )
    assert [part.tolist() for part in np.split(symbols, offsets[1:-1])] == list(
        map(apply_merges, words)
    )


def test_handles_column_collisions_unknown_token_ids_and_empty_tables(spark):
    tokenizer = bpe.WordBpe(WORD_FILE)
    counter = read_piece_counter(PIECE_FILE)
    docs = frame(spark, [(1, "A cat")])
    encoded_df = bpe.encode(docs, tokenizer, keep=["doc_id", "token_ids"])
    assert collect_sorted(bpe.decode(encoded_df, tokenizer)) == [(1, "a</w> cat</w>")]
    assert collect_sorted(count_tokens(docs, counter, keep=["score", "n_tokens"])) == [
        ("extra", 5, 2)
    ]
    invalid_ids_df = frame(
        spark, [(1, None), (2, [None, -1, 0, 10**6])], "doc_id long, ids array<int>"
    )
    assert collect_sorted(
        bpe.decode(invalid_ids_df.selectExpr("doc_id", "ids AS token_ids"), tokenizer)
    ) == [(1, ""), (2, "!")]
    assert bpe.decode(bpe.encode(frame(spark, []), tokenizer), tokenizer).isEmpty()
    assert count_tokens(frame(spark, []), counter).isEmpty()
    assert collect_sorted(bpe.encode(frame(spark, [(1, None)]), tokenizer)) == [(1, [])]
    assert collect_sorted(count_tokens(frame(spark, [(1, None)]), counter)) == [
        (1, 0, 0)
    ]


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="word ends"):
        bpe.WordBpe(resolve_vocabulary_path(None, "byte_bpe_50k.json"))
