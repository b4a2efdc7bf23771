"""Extract the main text of web pages using tag-path ratios (Wu et al., "Web News Extraction via Path Ratios").

An article's blocks share a few tag paths, and those paths contain long, punctuated text. Each path's totals and
per-block ratios of length and punctuation are fused into one score. Smoothing over neighbouring paths then boosts the
scores of headings, lists and tables between paragraphs, and a threshold selects the paths whose blocks are kept.
Pages are processed independently, so extraction runs in a single pass without a shuffle.
"""

import math
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame

from starmart.llm.frames import apply_batch_udf, sanitize_text
from starmart.llm.html_blocks import HEADING_TAGS, Block, Page, TagPath, parse_page

# Sentence and clause punctuation in Latin, Arabic, Devanagari and East Asian scripts.
_PUNCTUATION = ".,;:!?،؟।。，、！？"
# Smoothing kernel widths, in tag levels: scores decay quickly towards ancestors and slowly towards descendants.
_OUTWARD_WIDTH, _INWARD_WIDTH = 0.5, 3.0
_KERNEL_RADIUS = 8


def extract_main_text(pages: DataFrame, threshold: float = 0.2) -> DataFrame:
    """Add a ``text`` column containing the main text extracted from ``html``.

    Blocks whose tag path scores at least ``threshold`` times the page's highest score are joined by blank lines.
    The text is empty for null or empty HTML and for pages without an article. Pages are parsed in full regardless of
    length or depth, malformed markup is tolerated, and tied paths are all kept. An existing ``text`` column is
    overwritten; other columns pass through unchanged, including nulls. Duplicate rows are preserved, and empty input
    returns an empty DataFrame.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html, threshold) for html in batch.to_pylist()],
            pa.string(),
        )

    return pages.withColumn(
        "text",
        apply_batch_udf(
            pages.sparkSession, sanitize_text("html"), lambda: extract_batch, "string"
        ),
    )


def extract_page_text(html: str, threshold: float = 0.2) -> str:
    """Extract the main text from a single HTML page."""
    page = parse_page(html)
    scores = score_paths(page)
    min_score = threshold * max(scores.values(), default=0)
    selected_texts, next_block_selected = [], False
    for block in reversed(page.blocks):
        is_content_heading = next_block_selected and block.path.tag in HEADING_TAGS
        next_block_selected = is_content_heading or scores[block.path] >= min_score > 0
        if next_block_selected:
            selected_texts.append(block.text)
    return "\n\n".join(reversed(selected_texts))


def score_paths(page: Page) -> dict[TagPath, float]:
    """Compute the fused, smoothed score for each tag path that contains text."""
    blocks_by_path = defaultdict(list)
    for block in page.blocks:
        blocks_by_path[block.path].append(block)
    ancestor_scores = defaultdict(float)
    for path, path_blocks in blocks_by_path.items():
        score = _fused_score(path_blocks)
        for distance, ancestor in enumerate(_get_ancestor_paths(path)):
            ancestor_scores[ancestor] += score * _gaussian(distance, _OUTWARD_WIDTH)
    return {
        path: _non_link_text_ratio(path_blocks)
        * max(
            ancestor_scores[ancestor] * _gaussian(distance, _INWARD_WIDTH)
            for distance, ancestor in enumerate(_get_ancestor_paths(path))
        )
        for path, path_blocks in blocks_by_path.items()
    }


def _fused_score(blocks: list[Block]) -> float:
    text = "".join(block.text for block in blocks)
    length = len(text) * _non_link_text_ratio(blocks)
    punctuation_count = 1 + sum(map(text.count, _PUNCTUATION))
    length_ratio = length / len(blocks)
    punctuation_ratio = punctuation_count / len(blocks)
    return math.sqrt(length * length_ratio * punctuation_count * punctuation_ratio)


def _non_link_text_ratio(blocks: list[Block]) -> float:
    return 1 - sum(block.link_length for block in blocks) / sum(
        len(block.text) for block in blocks
    )


def _get_ancestor_paths(path: TagPath) -> list[TagPath]:
    """Return ancestor paths within the kernel radius, nearest first. An ``article`` subtree counts as one container."""
    ancestors = [path.article or path.parent or path]
    while ancestors[-1].parent and len(ancestors) < _KERNEL_RADIUS:
        ancestors.append(ancestors[-1].parent)
    return ancestors


def _gaussian(distance: int, width: float) -> float:
    return math.exp(-0.5 * (distance / width) ** 2)
