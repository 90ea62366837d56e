"""Extract a web page's main text using tag path ratios.

An article's blocks share a few tag paths, which contain long, punctuated text (Wu, Li, Hu and Wu,
"Web news extraction via path ratios", 2013). Pages are scored independently, so no shuffle is
needed; each task scores the blocks of many pages in one batch.

Every visible block is scored. Tags and names only weight a path relative to others on the same
page, so an element that wraps the whole article incurs no penalty.
"""

import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from recolake.llm.corpus import text_or_empty
from recolake.llm.html_blocks import BOILERPLATE_WEIGHT, DomContext, extract_text_blocks
from recolake.llm.words import text_udf
from recolake.session import apply_default_settings

_PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？]")

CONTENT_THRESHOLD = 0.6

# Score multipliers for paths with no, weak or strong article markup, and for paths that follow
# a headline.
_ARTICLE_FACTORS = np.array([1, 2, 10])
_HEADLINE_FACTOR = 4
# Minimum score for keeping a block marked as boilerplate when the page has nothing better.
_MIN_BOILERPLATE_SCORE = 2.5
# Gaussian weights for neighbouring blocks one and two positions away.
_SMOOTHING_KERNEL = {
    distance: np.exp(-(distance**2) / 2) for distance in (-2, -1, 1, 2)
}


def _parse_blocks(pages: pa.Array) -> pd.DataFrame:
    rows = [
        (page, text, len(text), link_chars, len(_PUNCTUATION.findall(text)), *context)
        for page, html in enumerate(pages.to_pylist())
        for text, link_chars, context in extract_text_blocks(html)
    ]
    return pd.DataFrame(
        rows,
        columns=["page", "text", "chars", "link_chars", "marks", *DomContext._fields],
    )


def _collapse_wrappers(blocks: pd.DataFrame) -> pd.DataFrame:
    """Reassign blocks that are alone in an unnamed container to the parent container."""
    is_wrapper = ~blocks["named"] & (
        blocks.groupby(["page", "container"])["path"].transform("size") == 1
    )
    return blocks.assign(
        container=blocks["container"].mask(is_wrapper, blocks["outer"])
    )


def _path_ratios(blocks: pd.DataFrame) -> tuple[pd.Series, pd.Series, pd.Series]:
    """Return each block's combined path ratio, its path's blocks per container, and a link penalty.

    The ratio combines the path's mean non-link text length and punctuation count per block.
    Unnamed containers have no distinctive path, so they are also grouped by container id. The
    penalty is a multiplier below 1 if both the path and the block are mostly links.
    """
    by_path = blocks.groupby(
        ["page", "path", blocks["container"].mask(blocks["named"], 0)]
    )
    means = by_path[["chars", "link_chars", "marks"]].transform("mean")
    text_ratio = 1 + means["chars"] - means["link_chars"]
    punctuation_ratio = 1 + means["marks"]
    blocks_per_container = by_path["container"].transform("size") / by_path[
        "container"
    ].transform("nunique")
    mostly_links = [
        stats["link_chars"] > stats["chars"] / 2 for stats in (means, blocks)
    ]
    is_menu = mostly_links[0] & mostly_links[1] & (blocks["heading"] == 0)
    link_penalty = (text_ratio / (1 + means["chars"])).where(is_menu, 1)
    return np.sqrt(text_ratio * punctuation_ratio), blocks_per_container, link_penalty


def _shift_within_page(
    blocks: pd.DataFrame, values: pd.Series, periods: int
) -> pd.Series:
    """Lag ``values`` by ``periods`` blocks within each page, filling with 0."""
    return values.astype(float).groupby(blocks["page"]).shift(periods, fill_value=0)


def _smooth_scores(blocks: pd.DataFrame, scores: pd.Series) -> pd.Series:
    """Raise each score to its container's maximum or its neighbours' weighted mean, if higher."""
    # Use the container's maximum, so that headings and lists stay with their paragraphs.
    scores = scores.groupby([blocks["page"], blocks["container"]]).transform("max")
    # Smooth in document order, to keep blocks that have their own container within the article.
    neighbour_sum = sum(
        weight
        * _shift_within_page(blocks, scores, distance)
        * (_shift_within_page(blocks, blocks["container"], distance) == blocks["outer"])
        for distance, weight in _SMOOTHING_KERNEL.items()
    )
    return np.maximum(scores, neighbour_sum / sum(_SMOOTHING_KERNEL.values()))


def _relative_scores(blocks: pd.DataFrame) -> pd.Series:
    """Return each block's weighted, smoothed score, normalized by the best score on its page."""
    ratio, blocks_per_container, link_penalty = _path_ratios(blocks)
    page = blocks["page"]
    weight = blocks["weight"]
    is_h1 = blocks["heading"] == 1
    follows_h1 = (
        _shift_within_page(blocks, is_h1, 1)
        .groupby([page, blocks["container"]])
        .transform("max")
    )
    follows_h1 = (
        follows_h1.groupby([page, blocks["path"]])
        .transform("max")
        .where(blocks["named"], follows_h1)
    )
    # Boost blocks that share a container, so an article outscores a longer comment thread.
    raw_scores = ratio * np.sqrt(blocks_per_container) * weight * link_penalty
    raw_scores *= (
        _ARTICLE_FACTORS[blocks["article"].to_numpy(int)] * _HEADLINE_FACTOR**follows_h1
    )
    best_idx = raw_scores.groupby(page).transform("idxmax").to_numpy(int)

    # Limit how far smoothing can raise a section marked as boilerplate, based on its own ratio.
    section_ratio = (ratio * weight).groupby([page, blocks["part"]]).transform("max")
    relative_ratio = (section_ratio / (ratio * weight).to_numpy()[best_idx]).clip(
        upper=1
    )
    scores = _smooth_scores(blocks, raw_scores) * link_penalty
    scores = np.maximum(scores, _shift_within_page(blocks, scores, -1) * is_h1)
    scores *= relative_ratio.where(weight < weight.to_numpy()[best_idx], 1)
    min_divisor = (
        (weight.to_numpy()[best_idx] <= BOILERPLATE_WEIGHT)
        * _MIN_BOILERPLATE_SCORE
        / CONTENT_THRESHOLD
    )
    return (scores / np.maximum(raw_scores.to_numpy()[best_idx], min_divisor)).fillna(0)


def extract_main_text_batch(
    pages: pa.Array, threshold: float = CONTENT_THRESHOLD
) -> pa.Array:
    """Extract the main text of each HTML page in an Arrow array."""
    blocks = _parse_blocks(pages)
    if len(blocks):
        blocks = blocks[_relative_scores(_collapse_wrappers(blocks)) >= threshold]
    texts_by_page = [[] for _ in range(len(pages))]
    for page, text in zip(blocks["page"], blocks["text"]):
        texts_by_page[page].append(text)
    return pa.array(map(" ".join, texts_by_page), pa.string())


def extract_main_text(
    pages: DataFrame, threshold: float = CONTENT_THRESHOLD
) -> DataFrame:
    """Add a ``text`` column with the content blocks of each row's ``html``, joined by spaces.

    A block is content if its smoothed path score is at least ``threshold`` times the page's best.
    Null pages, empty pages and pages without visible text produce an empty string. Malformed
    markup is parsed on a best-effort basis.
    """
    apply_default_settings(pages.sparkSession)
    extract_udf = text_udf(
        lambda batch: extract_main_text_batch(batch, threshold), "string", 1 << 21
    )
    return pages.withColumn("text", extract_udf(text_or_empty("html")))
