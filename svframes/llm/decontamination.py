"""Detect benchmark contamination with a prefix-filtered set similarity join (Chaudhuri et al., 2006; Xiao et al., 2008).

Each window of a benchmark item is represented as a set of word shingles with their offsets. A document span that
contains ``needed`` of these n shingles must contain at least one of any n - needed + 1 of them, so only that many, the
rarest in the corpus, are used as join keys. Candidates are pruned by length and position, then verified on the words.

Documents are never shuffled. A fixed-size Bloom filter selects candidate shingles, which are emitted with their
surrounding words. A larger benchmark raises the false positive rate but never changes the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from svframes.llm import ragged
from svframes.llm.batches import map_rows, slice_batch
from svframes.llm.columns import document_key, filter_documents_by_key, clean_text
from svframes.operators.joins import LookupTable
from svframes.workspace import materialize, measure

WINDOW_WORDS = 13
SHINGLE_WORDS = 3
WORDS_PER_HIT = 20
BLOOM_FILTER_WORDS = 1 << 20

# The low bits of a hash select a 64-bit filter word; the six bits at each of these shifts select a bit within it.
_BLOOM_HASH_SHIFTS = (32, 40, 48)
_HASH_MULTIPLIER = np.int64(0x2545F4914F6CDD1D)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    containment: float = 1.0,
    words_per_hit: int = WORDS_PER_HIT,
) -> DataFrame:
    """Measure how much of each document's full text matches windows of the ``benchmark`` items (item_id, text).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is ``window_words``
    consecutive words of an item, or the whole item if it is shorter. It matches a span of the same length that has at
    least the fraction ``containment`` of its shingles at the same offsets; 1 requires an exact match.

    Returns ``doc_id``, ``document_key``, ``n_words``, ``n_hit`` (words covered by a match), the sorted ``item_ids``
    and ``contaminated`` (at least one hit, and at least one per ``words_per_hit`` words).

    Null and empty texts have no words in either input. Items with a null id produce hits but are not listed, and
    duplicate items count once. Null document ids and duplicate document rows are preserved, and other columns are
    ignored. Empty ``docs`` yields no rows; an empty ``benchmark`` yields no hits.
    """
    if not 0 < containment <= 1:
        raise ValueError("containment must be above 0 and at most 1")
    windows, metrics = measure(
        _build_benchmark_windows(benchmark, window_words, containment),
        sizes=F.collect_set("shingle_words"),
    )
    shingle_sizes = metrics["sizes"] or [SHINGLE_WORDS]
    prefixes = LookupTable(
        _select_prefix_shingles(
            windows, _count_corpus_shingles(docs, windows, shingle_sizes)
        )
    )
    doc_probes = materialize(
        _build_probes(
            docs, _build_bloom_filter(prefixes.table), shingle_sizes, window_words
        )
    )

    hit_words = F.array_distinct(
        F.flatten(
            F.collect_set(F.sequence("start", F.col("start") + F.size("words") - 1))
        )
    )
    item_ids = F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids"))))
    hits = (
        _verify_occurrences(doc_probes, prefixes)
        .groupBy("row")
        .agg(F.size(hit_words).alias("n_hit"), item_ids.alias("items"))
    )
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return doc_probes.join(hits, "row", "left").select(
        "doc_id",
        "document_key",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("items", F.array()).alias("item_ids"),
        ((n_hit > 0) & (n_hit * words_per_hit >= F.col("n_words"))).alias(
            "contaminated"
        ),
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows that find_contamination flags as contaminated, leaving all columns unchanged."""
    return filter_documents_by_key(
        docs,
        find_contamination(docs, benchmark, **options).where("contaminated"),
        "anti",
    )


class _ShingledTexts:
    """Splits a batch of texts into words and hashes their shingles."""

    def __init__(self, texts: pa.Array):
        self.words, self.offsets = ragged.unnest(
            ragged.split_words(texts, ragged.NON_ALPHANUMERIC)
        )
        encoded = self.words.dictionary_encode()
        hashes = pd.util.hash_array(
            encoded.dictionary.to_numpy(zero_copy_only=False), categorize=False
        )
        self.word_hashes = hashes.view(np.int64)[encoded.indices.to_numpy()]

    def hashes(self, size: int) -> np.ndarray:
        """Hash the ``size``-word shingle starting at each word. Hashes that cross the end of a text are invalid."""
        hashes = self.word_hashes
        for step in range(1, size):
            hashes = hashes * _HASH_MULTIPLIER + np.roll(self.word_hashes, -step)
        return hashes

    def passing(self, bloom_filter: np.ndarray, shingle_sizes: list[int]) -> np.ndarray:
        """Return the shingles that pass the Bloom filter, in text order, as three rows: start, text index and hash."""
        matches_by_size = []
        for size in shingle_sizes:
            hashes = self.hashes(size)
            filter_words = bloom_filter[hashes & BLOOM_FILTER_WORDS - 1]
            starts = np.flatnonzero(filter_words)
            for shift in _BLOOM_HASH_SHIFTS:
                starts = starts[
                    filter_words[starts] >> (hashes[starts] >> shift & 63) & 1 == 1
                ]
            text_idx = np.searchsorted(self.offsets, starts, "right") - 1
            matches_by_size.append(
                np.stack([starts, text_idx, hashes[starts]])[
                    :, starts + size <= self.offsets[text_idx + 1]
                ]
            )
        matches = np.hstack(matches_by_size)
        return matches[:, np.argsort(matches[0], kind="stable")]


def _build_benchmark_windows(
    benchmark: DataFrame, window_words: int, containment: float
) -> DataFrame:
    """Return each distinct window's ``words``, ``shingles``, shingle size, matches ``needed`` and ``item_ids``."""
    max_shingle_size = min(SHINGLE_WORDS, window_words)

    def shingle_texts(texts: pa.Array) -> list:
        items = _ShingledTexts(texts)
        n_words = np.diff(items.offsets)
        sizes = np.clip(n_words, 1, max_shingle_size)
        counts = n_words - sizes + 1
        hashes_by_size = np.stack(
            [items.hashes(size + 1) for size in range(max_shingle_size)]
        )
        hashes = hashes_by_size[
            np.repeat(sizes - 1, counts),
            ragged.expand_ranges(items.offsets[:-1], counts),
        ]
        shingles = ragged.nest(hashes, ragged.lengths_to_offsets(counts))
        return [
            ragged.nest(items.words, items.offsets),
            shingles,
            sizes.astype(np.int32),
        ]

    schema = "words array<string>, shingles array<long>, shingle_words int"
    items = map_rows(benchmark, ["item_id"], clean_text(), shingle_texts, schema).where(
        F.size("words") > 0
    )
    window_starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    words = F.slice("words", F.col("first"), window_words).alias("words")
    shingles = F.slice(
        "shingles", F.col("first"), window_words - max_shingle_size + 1
    ).alias("shingles")
    return (
        items.withColumn("first", F.explode(window_starts))
        .groupBy(words, shingles, "shingle_words")
        .agg(F.collect_set("item_id").alias("item_ids"))
        .withColumn("needed", F.ceil(F.round(F.size("shingles") * containment, 9)))
    )


def _build_bloom_filter(df: DataFrame) -> Broadcast:
    """Build and broadcast a blocked Bloom filter on ``shingle``, with a fixed size of BLOOM_FILTER_WORDS words."""
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(shingle, {shift}) & 63))"
        for shift in _BLOOM_HASH_SHIFTS
    )
    by_word = df.groupBy(F.pmod("shingle", BLOOM_FILTER_WORDS).alias("word"))
    filter_words = by_word.agg(F.bit_or(F.expr(mask_sql)).alias("bits")).toArrow()
    bloom_filter = np.zeros(BLOOM_FILTER_WORDS, np.int64)
    bloom_filter[filter_words["word"].to_numpy()] = filter_words["bits"].to_numpy()
    return df.sparkSession.sparkContext.broadcast(bloom_filter)


def _count_corpus_shingles(
    docs: DataFrame, windows: DataFrame, shingle_sizes: list[int]
) -> DataFrame:
    """Count the corpus ``occurrences`` of each benchmark ``shingle``, plus any Bloom filter false positives."""
    bloom_filter = _build_bloom_filter(
        windows.select(F.explode("shingles").alias("shingle"))
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in slice_batch(batch):
                hashes = _ShingledTexts(texts).passing(
                    bloom_filter.value, shingle_sizes
                )[2]
                yield pa.record_batch(
                    list(np.unique(hashes, return_counts=True)), names=["shingle", "n"]
                )

    partial_counts = docs.select(clean_text()).mapInArrow(
        count_partition, "shingle long, n long"
    )
    return partial_counts.groupBy("shingle").agg(F.sum("n").alias("occurrences"))


def _select_prefix_shingles(windows: DataFrame, counts: DataFrame) -> DataFrame:
    """Select each window's rarest shingles with their ``offset``, just enough that any match must contain one."""
    shingles = windows.select(
        "*", F.posexplode("shingles").alias("offset", "shingle")
    ).join(counts, "shingle", "left")
    by_rarity = Window.partitionBy("words").orderBy(
        F.asc_nulls_first("occurrences"), "shingle", "offset"
    )
    ranked = shingles.withColumn("place", F.row_number().over(by_rarity))
    prefix_length = F.size("shingles") - F.col("needed") + 1
    return ranked.where(F.col("place") <= prefix_length).drop(
        "shingles", "occurrences", "place"
    )


def _build_probes(
    docs: DataFrame,
    bloom_filter: Broadcast,
    shingle_sizes: list[int],
    window_words: int,
) -> DataFrame:
    """Return each document's ``row`` id, ``n_words`` and ``probes``: candidate shingles with their context words."""

    def extract_probes(texts: pa.Array) -> list:
        shingled = _ShingledTexts(texts)
        starts, text_idx, hashes = shingled.passing(bloom_filter.value, shingle_sizes)
        text_start = shingled.offsets[text_idx]
        context_start = np.maximum(starts - window_words + 1, text_start)
        context_end = np.minimum(starts + window_words, shingled.offsets[text_idx + 1])
        fields = {
            "shingle": hashes,
            "position": (starts - text_start).astype(np.int32),
            "context_start": (context_start - text_start).astype(np.int32),
            "context": ragged.take_ranges(
                shingled.words, context_start, context_end - context_start
            ),
        }
        probes = ragged.nest(
            pa.record_batch(fields).to_struct_array(),
            np.searchsorted(starts, shingled.offsets),
        )
        return [np.diff(shingled.offsets), probes]

    schema = "n_words long, probes array<struct<shingle long, position int, context_start int, context array<string>>>"
    keyed_docs = docs.select("doc_id", "text", document_key().alias("document_key"))
    doc_probes = map_rows(
        keyed_docs, ["doc_id", "document_key"], clean_text(), extract_probes, schema
    )
    return doc_probes.withColumn("row", F.monotonically_increasing_id())


def _verify_occurrences(doc_probes: DataFrame, prefixes: LookupTable) -> DataFrame:
    """Return the verified matches: ``row``, the ``start`` word offset, and the window's ``words`` and ``item_ids``."""
    start = F.col("start")
    length = F.size("words")
    size = F.col("shingle_words")
    candidates = prefixes.join_to(
        doc_probes.select("row", "n_words", F.inline("probes")), ["shingle"]
    )
    in_bounds = (length <= F.col("n_words")) & start.between(
        0, F.col("n_words") - length
    )
    shift = start - F.col("context_start")
    positions = F.sequence(F.lit(1), length - size + 1)
    matched = F.filter(
        positions,
        lambda pos: F.slice("words", pos, size)
        == F.slice("context", pos + shift, size),
    )
    aligned = candidates.withColumn("start", F.col("position") - F.col("offset"))
    return aligned.where(F.when(in_bounds, F.size(matched) >= F.col("needed"))).select(
        "row", "start", "words", "item_ids"
    )
