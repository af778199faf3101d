"""Test SimHash fingerprints, bit-sliced Hamming distances and near-duplicate groups against all-pairs comparison."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash

from svframes.llm import jobs
from svframes.llm.bit_planes import find_close_pairs
from svframes.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicates,
)
from tests.llm.corpus import (
    write_input_tables,
    frame,
    read_input_rows,
    lowercase_words,
    make_edge_case_rows,
    generate_prose,
    collect_sorted,
    sort_rows,
)


def fingerprint(text):
    words = lowercase_words(text)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * bit_column.count("1") > len(hashes)] for bit_column in zip(*hashes)
        ),
        2,
    )


def label_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def cluster_within_radius(fingerprints, radius):
    close_pairs = (
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if (a ^ b).bit_count() <= radius
    )
    return label_components(fingerprints, close_pairs)


def generate_near_fingerprints(rng, n):
    """Generate up to n distinct fingerprints within a small Hamming distance of each other."""
    centre = rng.getrandbits(64)
    return sorted(
        {
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(2, 5)))
            for _ in range(n)
        }
    )


def test_near_duplicate_groups_match_brute_force(spark, small, tmp_path):
    rng = random.Random(9)
    revisions = [generate_prose(rng, 900, vocabulary=4000)]
    for _ in range(80):
        revisions.append(f"{revisions[-1]} {generate_prose(rng, 4)}")
    rows = make_edge_case_rows([*revisions, generate_prose(rng, 70_000)])
    rows += [
        (doc_id + 100, text)
        for doc_id, text in read_input_rows(small, "documents", "doc_id", "text")
    ]
    doc_fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    group_by_fingerprint = cluster_within_radius(
        [value for _, value in doc_fingerprints], 2
    )
    doc_ids_by_group = defaultdict(set)
    for doc_id, value in doc_fingerprints:
        doc_ids_by_group[group_by_fingerprint[value]].add(doc_id)
    expected = (
        (
            doc_id,
            f"{value:016x}",
            min(doc_ids_by_group[group_by_fingerprint[value]] - {None}),
        )
        for doc_id, value in doc_fingerprints
    )
    assert collect_sorted(
        jobs.near_duplicate_groups(spark, write_input_tables(tmp_path, documents=rows))
    ) == sort_rows(expected)
    assert len(set(group_by_fingerprint.values())) < len(group_by_fingerprint) - 10


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 6])
def test_bit_sliced_hamming_distances_match_popcount(radius):
    fingerprints = generate_near_fingerprints(random.Random(radius), 150) * 2
    bucket_ends = np.where(np.arange(len(fingerprints)) < 70, 70, len(fingerprints))
    batches = find_close_pairs(np.array(fingerprints, np.uint64), bucket_ends, radius)
    actual = sorted(
        pair for left, right in batches for pair in zip(left.tolist(), right.tolist())
    )
    pairs = combinations(range(len(fingerprints)), 2)
    assert actual == [
        (i, j)
        for i, j in pairs
        if j < bucket_ends[i]
        and (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    fingerprints = generate_near_fingerprints(random.Random(10), 500)
    signed_df = frame(
        spark, [(value - (value >> 63 << 64),) for value in fingerprints], "value long"
    )
    edges = link_fingerprints(
        signed_df.selectExpr("value AS fingerprint"), radius=2, bucket_size=20
    ).collect()
    assert label_components(
        fingerprints, [(a % 2**64, b % 2**64) for a, b in edges]
    ) == cluster_within_radius(fingerprints, 2)


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    rows = [
        (5, "a b c"),
        (3, "A  b c"),
        (None, "a b c"),
        (7, "twice"),
        (7, "twice"),
        (7, "same id"),
    ]
    rows += [
        (None, "no id"),
        (None, "no id"),
        (9, ""),
        (8, None),
        *((doc_id, "hot") for doc_id in range(10, 400)),
    ]
    docs = frame(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [
        (3, "A  b c"),
        (7, "twice"),
        (7, "same id"),
        (None, "no id"),
        (8, None),
        (10, "hot"),
    ]
    assert collect_sorted(deduplicated_df, "doc_id", "text") == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(frame(spark, [])).isEmpty()
