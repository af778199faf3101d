"""Secret scanning with a trigram inverted index.

The index is partitioned by document, as in code search engines: each row is a shard holding about a megabyte of
documents and their trigram posting lists. As a result, neither indexing nor searching shuffles text, posting lists are
bounded by the shard size, and a stored index can be searched with new rules.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from svframes.llm import ragged
from svframes.llm.batches import slice_batch
from svframes.llm.columns import clean_text
from svframes.llm.spans import Rule, find_spans
from svframes.llm.trigram_queries import ANY_TEXT, Clause, build_trigram_query

SHARD_BYTES = 1 << 20

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

# Assignments to credential-like names, cloud access keys and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        _ASSIGNMENT_PATTERN,
        lambda match: F.length(F.regexp_extract(match, _ASSIGNMENT_PATTERN, 2)) >= 6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Published formats of keys, tokens and credentials.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]++-----END [A-Z ]{1,40}-----)?",
    ),
    Rule("github_token", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe_key", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("google_key", r"AIza[A-Za-z0-9_-]{35}"),
    Rule(
        "web_token",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]++\.eyJ[A-Za-z0-9_-]++\.[A-Za-z0-9_-]++",
    ),
    Rule("bearer", r"(?i)bearer [A-Za-z0-9._~+/-]{20,}=*"),
    Rule("url_password", r"://[^\s:/@]++:[^\s/@]++@"),
)

RULES = BASE_RULES + FORMAT_RULES


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` of all rule matches for each input row.

    Null or empty text has no spans. Null ids and duplicate rows are preserved, other columns are ignored, and empty
    input returns no rows. Text is indexed and searched in full, regardless of length.
    """
    return search_index(build_index(docs), rules)


def build_index(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Build one row per shard, with a ``documents`` array and ``postings`` mapping trigrams to indices in it."""
    texts = docs.select("doc_id", clean_text().alias("text"))

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for (ids,), shard in slice_batch(batch, shard_bytes):
                documents = pa.StructArray.from_arrays([ids, shard], ["doc_id", "text"])
                yield pa.record_batch(
                    {
                        "documents": ragged.nest(documents, [0, len(ids)]),
                        "postings": _build_postings(shard),
                    }
                )

    return texts.mapInArrow(
        build_shards,
        f"documents array<{texts.schema.simpleString()}>, postings map<int, array<int>>",
    )


def search_index(index: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return ``doc_id`` and the matching ``spans`` for every indexed document.

    Each pattern runs only on the documents selected by its trigram query, or on all documents if it has no required
    trigram. Patterns must use syntax common to Java and Python, and may be case-insensitive for ASCII letters only.
    """
    queries = [build_trigram_query(rule.pattern) for rule in rules]
    shards = index.select(
        "documents", F.array(*map(_evaluate_trigram_query, queries)).alias("candidates")
    )
    documents = shards.select(
        "candidates", F.posexplode("documents").alias("place", "document")
    )
    may_match = [
        F.array_contains(F.col("candidates")[rule_index], F.col("place"))
        for rule_index in range(len(rules))
    ]
    return documents.select(
        "document.doc_id",
        find_spans(F.col("document.text"), rules, may_match).alias("spans"),
    )


def _evaluate_trigram_query(query: Clause | bytes) -> Column:
    """Return the indices of a shard's matching documents, using intersections and unions of posting lists."""
    if query == ANY_TEXT:
        return F.sequence(F.lit(0), F.size("documents") - 1)
    if isinstance(query, bytes):
        return F.coalesce(
            F.try_element_at("postings", F.lit(int.from_bytes(query))), F.array()
        )
    return reduce(
        F.array_intersect if query.needs_all else F.array_union,
        map(_evaluate_trigram_query, query.parts),
    )


def _build_postings(texts: pa.Array) -> pa.MapArray:
    """Build one map from each trigram, as a big-endian integer, to the sorted indices of the texts containing it."""
    data, offsets = ragged.to_bytes(pc.ascii_lower(texts))
    doc_indices = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(offsets))
    data_int32 = data.astype(np.int32)
    trigrams = data_int32[:-2] << 16 | data_int32[1:-1] << 8 | data_int32[2:]
    pairs = np.sort(
        (trigrams.astype(np.int64) << 32 | doc_indices[2:])[
            doc_indices[:-2] == doc_indices[2:]
        ]
    )
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    starts = np.flatnonzero(np.diff(pairs >> 32, prepend=-1))
    posting_lists = ragged.nest(pairs.astype(np.int32), np.append(starts, len(pairs)))
    return pa.MapArray.from_arrays(
        [0, len(starts)], pa.array(pairs[starts] >> 32, pa.int32()), posting_lists
    )
