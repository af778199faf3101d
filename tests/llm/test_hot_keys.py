"""Test that operators return the same rows when broadcasting is disabled and every repeated key is salted."""

import random

import pytest

from svframes import workspace
from svframes.llm.decontamination import find_contamination
from svframes.llm.privacy import sanitise
from svframes.llm.simhash import drop_near_duplicates
from svframes.operators import joins
from tests.llm.corpus import frame, make_edge_case_rows, generate_prose, collect_sorted

PASSAGE = generate_prose(random.Random(12), 20)


def sanitised(docs):
    return sanitise(docs).select("doc.doc_id", "sanitised")


def contamination(docs):
    return find_contamination(
        docs, frame(docs.sparkSession, [(1, PASSAGE)], "item_id long, text string")
    )


@pytest.mark.parametrize("operator", [sanitised, contamination, drop_near_duplicates])
def test_salted_joins_match_broadcast_joins_on_skewed_data(
    spark, monkeypatch, operator
):
    rng = random.Random(13)
    # The name and email addresses are synthetic.
    duplicate_texts = [f"{PASSAGE} Quillfeather desk@example.org"] * 30
    unique_texts = [
        f"{generate_prose(rng, 30)} user{n}@example.org" for n in range(20)
    ] + [generate_prose(rng, 30) for _ in range(30)]
    docs = frame(spark, make_edge_case_rows(duplicate_texts + unique_texts))
    broadcast_result = collect_sorted(operator(docs))

    monkeypatch.setattr(workspace, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SHARE", 1)
    assert collect_sorted(operator(docs)) == broadcast_result
