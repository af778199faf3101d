"""Extract the main text of web pages by labelling their blocks with a minimum cut.

A logistic classifier scores each block's text, and the surrounding markup adjusts the score. The resulting log odds are
the block's capacity from the source (content) or to the sink (boilerplate). Additional edges connect adjacent blocks
and DOM siblings, so a short line surrounded by content is kept and a long one surrounded by menus is dropped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from svframes.llm.batches import map_rows
from svframes.llm.columns import clean_text
from svframes.llm.html_blocks import (
    ARTICLE,
    BOILERPLATE,
    FORM,
    HEADINGS,
    MAIN,
    UNMARKED,
    Block,
    split_blocks,
)
from svframes.llm.min_cut import find_source_side
from svframes.workspace import measure

MAX_TRAINING_PAGES = 2000
MIN_BLOCKS_PER_CLASS = 100

# Edge capacities, in log odds scaled by 100. Explicit markup outweighs the text score and all of a block's edges.
_TEXT_LIMIT = 300
_ZONE_ODDS = {ARTICLE: 1500, MAIN: 250, UNMARKED: 0, FORM: -1500, BOILERPLATE: -1500}
_PROSE_ODDS = 200
_LINK_ODDS = -200
_OUTSIDE_ODDS = -600
_NEIGHBOUR_EDGE_WEIGHT = 40
_SIBLING_EDGE_WEIGHT = 120

_PROSE_TAGS = HEADINGS | {"p", "blockquote", "pre"}
_SENTENCE_ENDS = tuple('.!?…。！？"”')


class BlockClassifier(NamedTuple):
    """Logistic regression weights for block text. The defaults are a prior for corpora with too little markup."""

    intercept: float = -3.5
    log_length: float = 0.9
    link_share: float = -5.0
    ends_sentence: float = 1.0


def fit_block_classifier(
    pages: DataFrame, max_training_pages: int = MAX_TRAINING_PAGES
) -> BlockClassifier:
    """Train a content classifier on blocks labelled by their markup, for use on unlabelled blocks.

    Uses at most ``max_training_pages`` distinct pages, sampled by a hash of their ``html``. Returns the prior if
    either class has fewer than MIN_BLOCKS_PER_CLASS labelled blocks.
    """
    hash_bucket = F.pmod(F.xxhash64("html"), max(pages.count(), 1))
    candidates = (
        pages.select("html").filter(hash_bucket < max_training_pages).distinct()
    )
    sample = candidates.orderBy(F.xxhash64("html")).limit(max_training_pages)
    examples_type = pa.list_(
        pa.struct({"label": pa.float64(), "features": pa.list_(pa.float64())})
    )

    def build_examples(page: str) -> list[tuple]:
        labelled = (
            block
            for block in split_blocks(page)
            if block.zone in (ARTICLE, BOILERPLATE)
        )
        return [
            (float(block.zone == ARTICLE), _extract_block_features(block))
            for block in labelled
        ]

    def label_batch(batch: pa.Array) -> list[pa.Array]:
        return [pa.array(map(build_examples, batch.to_pylist()), examples_type)]

    schema = "blocks array<struct<label double, features array<double>>>"
    labelled = map_rows(sample, [], clean_text("html"), label_batch, schema).select(
        F.inline("blocks")
    )
    count_exprs = {
        "boilerplate": F.count_if(F.col("label") == 0),
        "content": F.count_if(F.col("label") == 1),
    }
    blocks, class_counts = measure(labelled, **count_exprs)
    if min(class_counts.values()) < MIN_BLOCKS_PER_CLASS:
        return BlockClassifier()
    model = LogisticRegression(regParam=0.01).fit(
        blocks.withColumn("features", array_to_vector("features"))
    )
    return BlockClassifier(model.intercept, *map(float, model.coefficients.toArray()))


def extract_main_text(
    pages: DataFrame,
    classifier: BlockClassifier,
    keep_columns: Sequence[str] = ("page_id", "url"),
) -> DataFrame:
    """Return ``keep_columns`` and the main ``text`` of each row's full ``html``: its content blocks, joined by spaces.

    Null, empty and all-boilerplate pages yield an empty string. Null ids and duplicate rows are preserved, other
    columns are ignored, and empty input yields no rows. Ties go to the labelling with the least content.
    """

    def extract_batch(batch: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                [extract_page_text(page, classifier) for page in batch.to_pylist()],
                pa.string(),
            )
        ]

    return map_rows(
        pages, keep_columns, clean_text("html"), extract_batch, "text string"
    )


def extract_page_text(page: str, classifier: BlockClassifier) -> str:
    """Extract the main text of a single page."""
    blocks = split_blocks(page.removeprefix("\ufeff"))
    content_mask = find_source_side(
        _compute_content_scores(blocks, classifier), _build_block_edges(blocks)
    )
    return " ".join(
        block.text for block, is_content in zip(blocks, content_mask) if is_content
    )


def _extract_block_features(block: Block) -> tuple[float, float, float]:
    return (
        math.log(len(block.text)),
        block.link_share,
        float(block.text.endswith(_SENTENCE_ENDS)),
    )


def _compute_content_scores(
    blocks: list[Block], classifier: BlockClassifier
) -> list[int]:
    """Score each block as the cost of labelling it boilerplate minus the cost of labelling it content."""
    intercept, length_coef, link_coef, sentence_coef = classifier
    content_zone = max(
        (
            block.zone
            for block in blocks
            if block.zone >= MAIN and block.link_share <= 0.5
        ),
        default=UNMARKED,
    )
    scores, candidate_indices = [], []
    for i, block in enumerate(blocks):
        log_length, link_density, ends_sentence = _extract_block_features(block)
        odds = round(
            100
            * (
                intercept
                + length_coef * log_length
                + link_coef * link_density
                + sentence_coef * ends_sentence
            )
        )
        odds = max(-_TEXT_LIMIT, min(odds, _TEXT_LIMIT)) + _ZONE_ODDS[block.zone]
        if block.zone < content_zone:
            odds += _OUTSIDE_ODDS - max(_ZONE_ODDS[block.zone], 0)
        if link_density > 0.5:
            odds += _LINK_ODDS
        elif block.zone == content_zone:
            odds += _PROSE_ODDS * (block.tag in _PROSE_TAGS)
            candidate_indices.append(i)
        scores.append(odds)
    # Always keep the longest block with low link density in the content zone, even on very short pages.
    if candidate_indices:
        scores[max(candidate_indices, key=lambda i: len(blocks[i].text))] += _ZONE_ODDS[
            ARTICLE
        ]
    return scores


def _build_block_edges(blocks: list[Block]) -> Iterator[tuple[int, int, int]]:
    """Yield weighted edges linking each block to the previous block and previous sibling, if they share its zone."""
    last_block_by_parent: dict[int, int] = {}
    for i, block in enumerate(blocks):
        if i and blocks[i - 1].zone == block.zone:
            yield i - 1, i, _NEIGHBOUR_EDGE_WEIGHT
        sibling = last_block_by_parent.get(block.parent)
        if sibling is not None and blocks[sibling].zone == block.zone:
            yield sibling, i, _SIBLING_EDGE_WEIGHT
        last_block_by_parent[block.parent] = i
