"""Main text extraction from web pages by minimum-cut labelling.

A classifier scores each block of a page with the log odds of being content, which set the capacity
of its edge to the source or sink. Consecutive and sibling blocks are connected by smoothness edges,
weighted more heavily the closer they are in the DOM tree. The minimum cut then labels all blocks
jointly, so a short line inside an article is kept and a long one among menus is dropped.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natledger.llm.frames import apply_arrow_udf, hash_uniform, with_struct_fields
from natledger.llm.html_blocks import (
    BY_ARTICLE,
    BY_MAIN,
    BY_NAME,
    UNDECLARED,
    Block,
    Element,
    extract_text_blocks,
)
from natledger.llm.min_cut import find_source_side
from natledger.llm.regression import fit_softmax
from natledger.llm.words import to_struct_array, iter_chunks

# Block features and their initial weights for training.
PRIOR_WEIGHTS = {
    "declared_content": 7.0,
    "declared_boilerplate": -14.0,
    "constant": -4.0,
    "log_words": 0.7,
    "link_share": -4.0,
    "parent_share": 3.0,
    "ends_sentence": 0.5,
    "is_paragraph": 0.5,
    "is_heading": 0.5,
    "claims_copyright": -3.0,
}

# Log odds are multiplied by this factor and rounded to get integer capacities.
_CAPACITY_SCALE = 100


@dataclass(frozen=True)
class BlockClassifier:
    """A linear classifier with one weight per feature in ``PRIOR_WEIGHTS``."""

    weights: tuple[float, ...] = tuple(PRIOR_WEIGHTS.values())


def fit_block_classifier(
    pages: DataFrame,
    sample_pages: int = 1_000,
    sample_blocks: int = 20_000,
    ridge: float = 0.02,
) -> BlockClassifier:
    """Train on at most ``sample_blocks`` blocks from the ``html`` of about ``sample_pages`` pages.

    Labels come from markup that declares a block as content or boilerplate. Each block is used
    twice, with and without the declaration features, so the model generalizes to pages that lack
    such markup. If no block is labelled, the prior weights are returned.
    """

    def extract_labelled_features(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_chunks(arrays):
            matrices = (
                _extract_features(extract_text_blocks(page or ""))
                for page in chunk.to_pylist()
            )
            rows = [matrix[matrix[:, :2].any(axis=1)].tolist() for matrix in matrices]
            yield pa.array(rows, pa.list_(pa.list_(pa.float64())))

    sampled_pages = (
        pages.select("html")
        .filter(hash_uniform("html") * pages.count() < sample_pages)
        .distinct()
    )
    features_col = apply_arrow_udf(
        extract_labelled_features, "html", "array<array<double>>"
    )
    blocks = sampled_pages.select(
        F.xxhash64("html").alias("page"), features_col.alias("blocks")
    )
    blocks = blocks.select("page", F.posexplode("blocks"))
    sample = (
        blocks.orderBy(F.xxhash64("page", "pos"))
        .limit(sample_blocks)
        .select("col")
        .collect()
    )
    features = np.array([row.col for row in sample]).reshape(-1, len(PRIOR_WEIGHTS))
    masked_features = features * (np.arange(len(PRIOR_WEIGHTS)) >= 2)
    labels = np.tile(features[:, 0].astype(int), 2)
    prior = np.outer(BlockClassifier().weights, [-0.5, 0.5])
    weights = fit_softmax(
        np.vstack([features, masked_features]),
        labels,
        np.ones(len(labels)),
        prior,
        ridge,
    )
    return BlockClassifier(tuple((weights[:, 1] - weights[:, 0]).tolist()))


def extract_main_text(
    pages: DataFrame, classifier: BlockClassifier, smoothness: float = 6.0
) -> DataFrame:
    """Add the main ``text`` of each full ``html`` page, with ``n_blocks`` kept and ``n_dropped``.

    Pages are split into blocks at block elements and line breaks. Character references are decoded,
    whitespace within a block is collapsed, and blocks are joined with line feeds in page order. The
    penalty for labelling two connected blocks differently is ``smoothness / (1 + tree distance)``.

    Null, empty and content-free pages produce empty text. Ties go to the labelling that keeps fewer
    blocks. Rows are processed independently, including duplicates, so empty input returns an empty
    DataFrame. Existing columns are preserved unless they share a name with an output column.
    """
    weights = np.array(classifier.weights)

    def extract(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_chunks(arrays):
            texts, n_blocks, n_dropped = [], [], []
            for page in chunk.to_pylist():
                blocks = extract_text_blocks(page or "")
                scores = (
                    np.rint(_CAPACITY_SCALE * (_extract_features(blocks) @ weights))
                    .astype(int)
                    .tolist()
                )
                content_mask = find_source_side(
                    scores, _iter_smoothness_edges(blocks, _CAPACITY_SCALE * smoothness)
                )
                content_texts = [
                    block.text
                    for block, is_content in zip(blocks, content_mask)
                    if is_content
                ]
                texts.append("\n".join(content_texts))
                n_blocks.append(len(content_texts))
                n_dropped.append(len(blocks) - len(content_texts))
            yield to_struct_array(text=texts, n_blocks=n_blocks, n_dropped=n_dropped)

    return_schema = "text string, n_blocks long, n_dropped long"
    return with_struct_fields(pages, apply_arrow_udf(extract, "html", return_schema))


def _extract_features(blocks: list[Block]) -> np.ndarray:
    boilerplate_mask = [block.is_declared_boilerplate for block in blocks]
    chars_by_parent = Counter()
    chars_by_level = Counter()
    for block, is_boilerplate in zip(blocks, boilerplate_mask):
        non_link_chars = len(block.text) * (1 - block.link_share)
        chars_by_parent[block.element.parent] += non_link_chars
        chars_by_level[block.element.declared] += (
            0 if is_boilerplate else non_link_chars
        )
    # Use the strongest declaration level, skipping any that covers only a teaser's worth of text.
    min_chars = chars_by_level.total() / 5
    total_chars = chars_by_parent.total() or 1
    levels = (
        level
        for level in (BY_ARTICLE, BY_MAIN, BY_NAME)
        if chars_by_level[level] > min_chars
    )
    strongest_level = next(levels, UNDECLARED)
    rows = [
        (
            not is_boilerplate
            and block.element.declared >= strongest_level > UNDECLARED,
            is_boilerplate or strongest_level > block.element.declared == UNDECLARED,
            1,
            math.log(block.text.count(" ") + 2),
            block.link_share,
            chars_by_parent[block.element.parent] / total_chars,
            block.text[-1] in ".!?。",
            block.element.tag == "p",
            block.is_heading,
            "©" in block.text,
        )
        for block, is_boilerplate in zip(blocks, boilerplate_mask)
    ]
    return np.array(rows, float).reshape(-1, len(PRIOR_WEIGHTS))


def _iter_smoothness_edges(
    blocks: list[Block], strength: float
) -> Iterator[tuple[int, int, int]]:
    """Yield edges from each block to the previous block and, if not adjacent, previous sibling."""
    last_child: dict[Element | None, int] = {}
    for index, block in enumerate(blocks):
        if index:
            yield index - 1, index, round(strength / (1 + block.distance))
        sibling = last_child.get(block.element.parent, index)
        if sibling < index - 1:
            yield sibling, index, round(strength / 3)
        last_child[block.element.parent] = index
