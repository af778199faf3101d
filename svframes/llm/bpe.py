"""Byte-pair encoding and decoding for vocabularies with an end-of-word suffix.

Each task deduplicates the words in a slice of texts and encodes them in vectorized merge rounds over one flat array.
The vocabulary is loaded on the driver and serialized with the tasks; its size is independent of the corpus.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from svframes.llm import ragged
from svframes.llm.batches import map_rows
from svframes.llm.columns import clean_text
from svframes.llm.merges import MergeTable

# Encoding uses about 20 bytes of memory per byte of text, so its slices are smaller than those of other operators.
SLICE_SIZE = 1 << 20

# The normalizer that a tokenizer file must declare.
_NORMALIZER = {
    "type": "Sequence",
    "normalizers": [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
    ],
}
_CHUNK_END = "\n"
# Beyond Latin, Greek and Cyrillic, some characters' case, class and composition vary between Unicode versions.
_VERSION_DEPENDENT_CHUNK = regex.compile(
    r"(?m)^([\x00-\x09\x0b-\u052f]*+[^\x00-\u052f].*)"
)


class WordBpe:
    """A lowercasing, byte-level BPE tokenizer that drops whitespace, loaded from a ``tokenizer.json`` file."""

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        if (
            config["normalizer"] != _NORMALIZER
            or config["decoder"]
            or not model.get("end_of_word_suffix")
        ):
            raise ValueError(
                f"{path} is not a lower-casing BPE tokenizer with word ends and no decoder"
            )
        vocab = model["vocab"]
        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self.special = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        word_pattern = config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.word = regex.compile(f"{word_pattern}|{_CHUNK_END}")
        self.normalizer = tokenizers.Tokenizer.from_file(path).normalizer
        self.splitter = tokenizers.pre_tokenizers.Split(
            tokenizers.Regex(word_pattern), "removed", invert=True
        )
        self.table = MergeTable(
            (vocab[a], vocab[b], rank, vocab[a + b])
            for rank, (a, b) in enumerate(model["merges"])
        )
        self.inner_bytes = np.array([vocab[char] for char in _build_byte_alphabet()])
        self.final_bytes = np.array(
            [
                vocab[char + model["end_of_word_suffix"]]
                for char in _build_byte_alphabet()
            ]
        )
        id_to_token = {
            token_id: token for token, token_id in (vocab | self.special_ids).items()
        }
        self.tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Tokens never span whitespace, so each distinct chunk is encoded once."""
        chunks, offsets = ragged.unnest(pc.ascii_split_whitespace(texts))
        chunks = chunks.dictionary_encode()
        return ragged.concatenate_groups(
            self._encode_chunks(chunks.dictionary).take(chunks.indices), offsets
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to space-separated tokens, skipping null and unknown ids."""
        ids, offsets = ragged.unnest(token_ids)
        ids = ids.fill_null(-1).to_numpy()
        tokens = self.tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self.tokens)))
        )
        if tokens.null_count:
            tokens, offsets = (
                tokens.drop_null(),
                ragged.lengths_to_offsets(np.asarray(tokens.is_valid()))[offsets],
            )
        return pc.binary_join(ragged.nest(tokens, offsets), " ")

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        # Prepend the chunk delimiter and special tokens so they get the lowest dictionary indexes.
        reserved = {_CHUNK_END: []} | {
            token: [token_id] for token, token_id in self.special_ids.items()
        }
        joined = (
            pc.binary_join(ragged.nest(chunks, [0, len(chunks)]), _CHUNK_END)[0].as_py()
            + _CHUNK_END
        )
        words = pa.array(
            [*reserved, *self._split(joined)], pa.string()
        ).dictionary_encode()
        bpe_ids = self._encode_words(words.dictionary[len(reserved) :])
        encoded = pa.concat_arrays([pa.array(reserved.values(), bpe_ids.type), bpe_ids])
        word_idx = words.indices.to_numpy()[len(reserved) :]
        return ragged.concatenate_groups(
            encoded.take(word_idx), np.append(0, np.flatnonzero(word_idx == 0) + 1)
        )

    def _split(self, text: str) -> list[str]:
        """Split text into normalized words, leaving special tokens unchanged."""
        words = []
        for part in self.special.split(text):
            words += [part] if part in self.special_ids else self._ordinary_words(part)
        return words

    def _ordinary_words(self, text: str) -> list[str]:
        """Normalize and pre-tokenize text. Unicode-version-dependent chunks use the slower ``tokenizers`` path."""
        words = []
        for i, segment in enumerate(_VERSION_DEPENDENT_CHUNK.split(text)):
            if i % 2:
                words += [
                    word
                    for word, _ in self.splitter.pre_tokenize_str(
                        self.normalizer.normalize_str(segment)
                    )
                ]
            else:
                # The tokenizer lowercases each character independently, so capital sigma never becomes final sigma.
                words += self.word.findall(
                    unicodedata.normalize("NFC", segment).replace("Σ", "σ").lower()
                )
        return words

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        word_bytes, offsets = ragged.to_bytes(words)
        symbols = self.inner_bytes[word_bytes]
        last_byte_idx = offsets[1:] - 1
        symbols[last_byte_idx] = self.final_bytes[word_bytes[last_byte_idx]]
        ids, offsets = self.table.merge(symbols, offsets)
        return ragged.nest(ids.astype(np.int32), offsets)


def encode(
    docs: DataFrame, tokenizer: WordBpe, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and each text's ``token_ids``, without truncation, padding or inserted tokens.

    Special tokens in the text map to their ids. Null, empty or blank text produces an empty array. Null document ids
    and duplicate rows are preserved, other columns are ignored, and empty input produces empty output.
    """
    schema = "token_ids array<int>"
    return map_rows(
        docs,
        keep,
        clean_text(),
        lambda texts: [tokenizer.encode(texts)],
        schema,
        SLICE_SIZE,
    )


def decode(
    encoded_df: DataFrame, tokenizer: WordBpe, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and the ``decoded`` text; null or empty ``token_ids`` decode to an empty string."""
    token_ids = F.coalesce("token_ids", F.array())
    return map_rows(
        encoded_df,
        keep,
        token_ids,
        lambda ids: [tokenizer.decode(ids)],
        "decoded string",
        SLICE_SIZE,
    )


def round_trip(
    docs: DataFrame, tokenizer: WordBpe, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Compute ``token_ids`` and ``decoded`` in a single pass, using one Python worker per task instead of two."""

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        token_ids = tokenizer.encode(texts)
        return [token_ids, tokenizer.decode(token_ids)]

    return map_rows(
        docs,
        keep,
        clean_text(),
        encode_and_decode,
        "token_ids array<int>, decoded string",
        SLICE_SIZE,
    )


def _build_byte_alphabet() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible in Latin-1, otherwise U+0100 or above."""
    remapped_bytes = [
        byte
        for byte in range(256)
        if byte == ragged.SPACE or not chr(byte).isprintable()
    ]
    return [
        chr(256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte)
        for byte in range(256)
    ]
