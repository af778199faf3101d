"""Token counting for a SentencePiece BPE vocabulary, with merges vectorised across all pre-tokens in a batch slice."""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from svframes.llm import ragged
from svframes.llm.batches import map_rows
from svframes.llm.columns import clean_text
from svframes.llm.merges import MergeTable

_SPACE_MARK = "▁"
# The first code points that take two, three and four bytes in UTF-8.
_UTF8_LENGTH_THRESHOLDS = (0x80, 0x800, 0x10000)


class PieceCounter:
    """Token counter for a BPE model with no text normalisation and byte fallback for unknown characters.

    Symbols are the vocabulary pieces, followed by four placeholders for unknown characters of one to four bytes.
    """

    def __init__(self, scores: dict[str, float]):
        """Build the counter from the ``scores`` of normal pieces (with literal spaces). Higher scores merge first."""
        ids = {piece: piece_id for piece_id, piece in enumerate(scores)}
        if any(
            " " in piece.lstrip(" ") or not ids.keys() >= set(piece) for piece in ids
        ):
            raise ValueError(
                "pieces must stay within words and consist of characters that are pieces too"
            )
        ranks = {
            score: rank
            for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
        }
        splits = ((piece[:i], piece[i:]) for piece in ids for i in range(1, len(piece)))
        self.table = MergeTable(
            (ids[a], ids[b], ranks[scores[a + b]], ids[a + b])
            for a, b in splits
            if a in ids and b in ids
        )
        char_pieces = sorted(
            (ord(piece), piece_id) for piece, piece_id in ids.items() if len(piece) == 1
        )
        self.letters, self.letter_ids = np.array(
            [*char_pieces, (sys.maxunicode + 1, 0)]
        ).T.copy()
        self.n_pieces = len(ids)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text. A pre-token is a run of spaces plus the following word."""
        prefixed = pc.binary_join_element_wise(
            "", pc.replace_substring(texts, _SPACE_MARK, " "), " "
        )
        data, offsets = ragged.to_bytes(
            pc.if_else(pc.equal(texts, ""), texts, prefixed)
        )
        starts = np.flatnonzero(ragged.is_flag_run_start(data == ragged.SPACE, offsets))
        pre_tokens = ragged.bytes_to_strings(
            data, starts, pa.string()
        ).dictionary_encode()
        counts = self._count_pre_tokens(pre_tokens.dictionary)
        return ragged.sums(
            counts[pre_tokens.indices.to_numpy()], np.searchsorted(starts, offsets)
        )

    def _count_pre_tokens(self, pre_tokens: pa.Array) -> np.ndarray:
        code_points = np.frombuffer(
            ragged.to_bytes(pre_tokens)[0].tobytes().decode().encode("utf-32-le"), "<i4"
        )
        indices = np.searchsorted(self.letters, code_points)
        symbols = self.letter_ids[indices]
        is_unknown = self.letters[indices] != code_points
        symbols[is_unknown] = self.n_pieces + np.searchsorted(
            _UTF8_LENGTH_THRESHOLDS, code_points[is_unknown], "right"
        )
        merged, offsets = self.table.merge(
            symbols, ragged.lengths_to_offsets(pc.utf8_length(pre_tokens).to_numpy())
        )
        return ragged.sums(np.maximum(merged - self.n_pieces, 0) + 1, offsets)


def read_piece_counter(path: str) -> PieceCounter:
    """Load a counter from a SentencePiece ``.model`` file. The library is used for loading only, not for counting."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    piece_ids = range(model.get_piece_size())
    probe = " Ａ  a\t"
    if (
        model.normalize(probe) != f" {probe}".replace(" ", _SPACE_MARK)
        or sum(map(model.is_byte, piece_ids)) != 256
    ):
        raise ValueError(
            f"{path} must have byte fallback, prefix a space and otherwise leave text unchanged"
        )
    reserved_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    normal_ids = (
        piece_id
        for piece_id in piece_ids
        if not any(check(piece_id) for check in reserved_checks)
    )
    return PieceCounter(
        {
            model.id_to_piece(i).replace(_SPACE_MARK, " "): model.get_score(i)
            for i in normal_ids
        }
    )


def count_tokens(
    docs: DataFrame, counter: PieceCounter, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns plus ``n_bytes`` and ``n_tokens`` for each row's full text, excluding BOS and EOS.

    Strings such as ``<s>`` are treated as plain text. Null or empty text has zero bytes and zero tokens. Null ids and
    duplicate rows are preserved, other columns are ignored, and empty input returns no rows.
    """

    def count_batch(texts: pa.Array) -> list:
        return [pc.binary_length(texts).cast(pa.int64()), counter.count(texts)]

    return map_rows(
        docs, keep, clean_text(), count_batch, "n_bytes long, n_tokens long"
    )
