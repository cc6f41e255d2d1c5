"""Extract the main text of web pages using shallow text features (Kohlschütter et al., 2010).

A decision tree classifies each block as content or boilerplate from its word count and link density, those of its
neighbours, and the enclosing markup. The tree is fitted on a small table of labelled pages and then pruned.
Extraction runs in a single pass with no shuffle.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from importlib import resources
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode, xxhash64

from foldwise.llm.decision_tree import DecisionTree, fit_tree
from foldwise.llm.frames import as_utf8_bytes, with_computed
from foldwise.llm.html_blocks import Block, extract_text_blocks
from foldwise.sources.outputs import create_summary_df

BLOCK_SEPARATOR = "\n\n"

_SENTINEL_BLOCK = Block("", 0, 1.0, 0, frozenset(), 0, 0)
# A marked region is treated as the article if it holds more than this share of the page's non-boilerplate words.
# A smaller region may be just a teaser, so it does not penalise the rest of the page.
_ARTICLE_SHARE_THRESHOLD = 0.25
# A non-heading block with a link density above this threshold ends a passage.
_LINK_DENSITY_THRESHOLD = 0.8
# CMSs apply the first set of keywords to arbitrary containers, and the second to whole layouts that have a sidebar.
_GENERIC_CONTAINER_KEYWORDS = frozenset("widget widgets paywall".split())
_SIDEBAR_KEYWORDS = frozenset("sidebar side rail".split())


class BlockFeatures(NamedTuple):
    """Classifier features for a block, the previous and next blocks, and the enclosing passage.

    A passage is a run of adjacent blocks bounded by a link-heavy block or the edge of a layout cell;
    ``passage_words`` counts its unlinked words.
    ``place`` is -2 in boilerplate, -1 outside the marked article, 1 inside it, and 0 if the page marks no article.
    """

    link_density: float
    words: int
    link_density_before: float
    words_before: int
    link_density_after: float
    words_after: int
    passage_words: float
    passage_has_heading: bool
    place: int


def extract_block_features(blocks: Sequence[Block]) -> list[BlockFeatures]:
    regions = _classify_page_regions(blocks)
    segment_ids = accumulate(
        block.link_density > _LINK_DENSITY_THRESHOLD and not block.heading
        for block in blocks
    )
    layout_cells = {block.cell for block in blocks if block.heading}
    passages = list(
        zip(
            segment_ids,
            regions,
            ((b.furniture, b.cell in layout_cells and b.cell) for b in blocks),
        )
    )
    passages_with_heading = {
        passage for block, passage in zip(blocks, passages) if block.heading
    }
    passage_words = Counter()
    for block, passage in zip(blocks, passages):
        passage_words[passage] += block.unlinked_words

    def build_features(
        prev_block: Block, block: Block, next_block: Block, passage: tuple, region: int
    ) -> BlockFeatures:
        shallow_features = (
            value
            for b in (block, prev_block, next_block)
            for value in (b.link_density, b.words)
        )
        return BlockFeatures(
            *shallow_features,
            passage_words[passage],
            passage in passages_with_heading,
            region,
        )

    return list(
        map(
            build_features,
            [_SENTINEL_BLOCK, *blocks],
            blocks,
            [*blocks[1:], _SENTINEL_BLOCK],
            passages,
            regions,
        )
    )


def _classify_page_regions(blocks: Sequence[Block]) -> list[int]:
    """Return each block's region code from its markup, ignoring sidebar keywords that also enclose the page title."""
    ignored_keywords = _GENERIC_CONTAINER_KEYWORDS.union(
        *(block.furniture & _SIDEBAR_KEYWORDS for block in blocks if block.heading == 1)
    )
    word_counts = [0.0, 0.0, 0.0]
    for block in blocks:
        word_counts[block.article] += (
            0 if block.furniture - ignored_keywords else block.unlinked_words
        )
    article_level = next(
        (
            level
            for level in (2, 1)
            if sum(word_counts[level:]) > _ARTICLE_SHARE_THRESHOLD * sum(word_counts)
        ),
        0,
    )

    def classify_region(block: Block) -> int:
        if block.furniture - ignored_keywords:
            return -2
        return (
            1 if block.article >= (article_level or 1) else -1 if article_level else 0
        )

    return list(map(classify_region, blocks))


def load_seed_pages(spark: SparkSession) -> DataFrame:
    """Load hand-labelled synthetic pages in common layouts, with columns ``html`` and ``main_text``."""
    source = (
        resources.files(__package__)
        .joinpath("labelled/pages.html")
        .read_text(encoding="utf-8")
    )
    rows = []
    for html in source.split("<!--page-->")[1:]:
        main_html = "<hr>".join(
            re.findall(r"<!--main-->(.*?)<!--end-->", html, re.DOTALL)
        )
        rows.append(
            (
                html,
                BLOCK_SEPARATOR.join(
                    block.text for block in extract_text_blocks(main_html)
                ),
            )
        )
    return create_summary_df(spark, rows, "html string, main_text string")


def fit_block_classifier(
    labelled_df: DataFrame, max_blocks: int = 100_000, max_depth: int = 8
) -> DecisionTree:
    """Fit the block classifier on pages with ``html`` and the expected ``main_text``.

    Above ``max_blocks`` blocks, a deterministic hash-based sample is used. A null ``main_text`` means the page has
    no main text. If there are no training blocks, the tree keeps every block.
    """

    def build_examples(html: pa.Array, main_text: pa.Array) -> list[list]:
        page_examples = []
        for page, expected_text in zip(_decode_utf8(html), _decode_utf8(main_text)):
            blocks, expected_blocks = extract_text_blocks(page), set(
                expected_text.split(BLOCK_SEPARATOR)
            )
            rows = (
                (*features, block.text in expected_blocks)
                for block, features in zip(blocks, extract_block_features(blocks))
            )
            page_examples.append([list(map(float, row)) for row in rows])
        return [page_examples]

    examples_df = with_computed(
        labelled_df,
        build_examples,
        [as_utf8_bytes("html"), as_utf8_bytes("main_text")],
        "blocks array<array<double>>",
    )
    blocks_df = examples_df.select(
        xxhash64("html").alias("page"), posexplode("blocks").alias("position", "block")
    )
    sample_rows = (
        blocks_df.orderBy(xxhash64("page", "position"))
        .limit(max_blocks)
        .select("block")
        .collect()
    )
    training_data = np.array([row.block for row in sample_rows]).reshape(
        -1, len(BlockFeatures._fields) + 1
    )
    return fit_tree(training_data[:, :-1], training_data[:, -1] == 1, max_depth)


def extract_main_text(
    pages_df: DataFrame, tree: DecisionTree, html_column: str = "html"
) -> DataFrame:
    """Add a ``text`` column with the blocks classified as content, in page order and separated by blank lines.

    Returns one row per input row, so empty input gives empty output. Pages that are null, empty or have no main text
    yield an empty string. Long pages are never truncated, and invalid UTF-8 bytes become replacement characters.
    An existing ``text`` column is overwritten; all other columns pass through.
    """
    return with_computed(
        pages_df,
        lambda html: [[html_to_main_text(page, tree) for page in _decode_utf8(html)]],
        [as_utf8_bytes(html_column)],
        "text string",
    )


def html_to_main_text(html: str, tree: DecisionTree) -> str:
    blocks = extract_text_blocks(html)
    return BLOCK_SEPARATOR.join(
        block.text
        for block, features in zip(blocks, extract_block_features(blocks))
        if tree.accepts(features)
    )


def _decode_utf8(values: pa.Array) -> list[str]:
    return [(value or b"").decode(errors="replace") for value in values.to_pylist()]
