"""Extract the main text of web pages as the maximum-scoring subsequence of words and tags.

See Pasternack and Roth, "Extracting Article Text from the Web with Maximum Subsequence
Segmentation" (2009). Words get positive scores and tags negative ones, based on their log odds of
appearing in the article of a labelled page. A linear scan then finds the best contiguous region.
All blocks are scored with the same weights. A page's own article markup only adds a bounded bonus,
so the region may be larger than the marked article, smaller than it or elsewhere on the page.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    expr,
    make_valid_utf8,
    shiftrightunsigned,
    xxhash64,
)

from tillhouse.llm.markup import Page, parse_page
from tillhouse.llm.rows import valid_utf8_text

Weights = Mapping[str, float]
"""Maps each token (a tag name or ``WORD``) to its score."""

WORD, BLOCK_BREAK = "#word", "\n\n"
TRAINING_PAGES = 5_000

# Default scores for words and tags that have no learned weight.
PRIOR_WORD_SCORE, PRIOR_TAG_SCORE = 1.0, -1.5

_MAX_TOKENS = 2_000
# Scores are clamped so that no tag outweighs more than 30 words, even with noisy labels.
_LEAST_WORD_SCORE = 0.2
_TAG_SCORES = (-6.0, -0.01)
# Large enough to offset the four tags between two table rows.
_ARTICLE_MARKUP_BONUS = -4 * _TAG_SCORES[0]


def label_from_markup(pages: DataFrame, sample_size: int = TRAINING_PAGES) -> DataFrame:
    """Label about ``sample_size`` pages from their markup, returning ``html`` and ``main_text``.

    These weak labels replace manual annotation: tag weights learned from pages with article markup
    generalise to pages without it, whose ``main_text`` is null. It is also null when the markup
    excludes most of a page's text, since the excluded text may be the rest of the article.
    """

    def extract_label(page: Page) -> str | None:
        text = _region_text(page, page.marked)
        total_chars = sum(len(block.text) for block in page.blocks)
        return text if 2 * len(text) > total_chars else None

    uniform_hash = shiftrightunsigned(xxhash64("page_id", "url"), 11) / 2**53
    sample = pages.filter(uniform_hash * pages.count() < sample_size)
    return sample.select("html", _map_pages(extract_label).alias("main_text"))


def fit_weights(labelled_pages: DataFrame) -> Weights:
    """Fit token weights from ``html`` and ``main_text``, ignoring rows where either is null.

    A block counts as content if it matches a block of the label. Tokens are counted on the
    executors, and only the most frequent ones get a weight.
    """

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter = Counter()
            for html, main_text in zip(*batch.columns):
                if main_text.is_valid:
                    _count_tokens(parse_page(html.as_py()), main_text.as_py(), counts)
            if counts:
                columns = map(list, [*zip(*counts), counts.values()])
                yield pa.record_batch(dict(zip(("token", "content", "n"), columns)))

    examples = labelled_pages.select(
        valid_utf8_text("html"), make_valid_utf8("main_text")
    )
    counts = (
        examples.toDF("html", "main_text")
        .mapInArrow(count_batch_tokens, "token string, content boolean, n long")
        .groupBy("token")
        .agg(
            expr("sum(if(content, n, 0)) AS within"),
            expr("sum(if(content, 0, n)) AS beyond"),
        )
        .orderBy(expr("-within - beyond"), "token")
        .take(_MAX_TOKENS)
    )
    num_content, num_boilerplate = (
        sum(row[field] for row in counts) + 1 for field in ("within", "beyond")
    )
    weights: dict[str, float] = {}
    for row in counts:
        # Smooth towards even odds with one pseudocount, split in proportion to the class sizes.
        smoothing = 1 / (num_content + num_boilerplate)
        log_odds = math.log(
            (row.within / num_content + smoothing)
            / (row.beyond / num_boilerplate + smoothing)
        )
        min_score, max_score = (
            (_LEAST_WORD_SCORE, math.inf) if row.token == WORD else _TAG_SCORES
        )
        weights[row.token] = min(max(log_odds, min_score), max_score)
    return weights


def main_text(weights: Weights, column: str = "html") -> Column:
    """Extract the blocks of each page's best region, joined by blank lines.

    Returns an empty string for a null page or an empty region. Each row is processed in full and
    independently, in time linear in its length.
    """
    return _map_pages(
        lambda page: _region_text(page, best_region(page, weights)), column
    )


def best_region(page: Page, weights: Weights) -> range:
    """Return the first highest-scoring range of blocks, counting the tags between them.

    The first marked block, usually a short title, gets the full markup bonus. For later marked
    blocks the bonus is capped at their tag penalty, so markup never raises a region's score above
    its word score plus one bonus.
    """
    word_score = weights.get(WORD, PRIOR_WORD_SCORE)

    def score_tags(tags: list[str]) -> float:
        return sum(weights.get(tag, PRIOR_TAG_SCORE) for tag in tags)

    def score_blocks() -> Iterator[tuple[float, float]]:
        for index, block in enumerate(page.blocks):
            gap_score = score_tags(block.gap)
            inline_score = score_tags(block.inline)
            block_score = _word_count(block.text) * word_score + inline_score
            if index in page.marked[1:]:
                gap_score += min(_ARTICLE_MARKUP_BONUS, -gap_score - inline_score)
            elif index in page.marked:
                block_score += _ARTICLE_MARKUP_BONUS
            yield gap_score, block_score

    return maximum_subsequence(score_blocks())


def maximum_subsequence(scores: Iterable[tuple[float, float]]) -> range:
    """Run Kadane's algorithm over (preceding gap score, item score) pairs."""
    best_range, best_total = range(0), 0.0
    start, total = 0, -math.inf
    for index, (gap_score, item_score) in enumerate(scores):
        total += gap_score
        if total <= 0:
            start, total = index, 0.0
        total += item_score
        if total > best_total:
            best_range = range(start, index + 1)
            best_total = total
    return best_range


def _map_pages(extractor: Callable[[Page], str | None], column: str = "html") -> Column:
    @arrow_udf("string")
    def extract_text(pages: pa.Array) -> pa.Array:
        return pa.array(
            (extractor(parse_page(html.as_py())) for html in pages), pa.string()
        )

    return extract_text(valid_utf8_text(column))


def _region_text(page: Page, region: range) -> str:
    return BLOCK_BREAK.join(page.blocks[index].text for index in region)


def _word_count(text: str) -> int:
    """Count space-separated words, or estimate from length for scripts that don't use spaces."""
    return max(text.count(" ") + 1, len(text) // 12)


def _count_tokens(page: Page, label: str, counts: Counter) -> None:
    label_blocks = {" ".join(block.split()) for block in label.split(BLOCK_BREAK)}
    prev_is_content = False
    for block in page.blocks:
        is_content = block.text in label_blocks
        counts.update((tag, is_content and prev_is_content) for tag in block.gap)
        counts.update((tag, is_content) for tag in block.inline)
        counts[WORD, is_content] += _word_count(block.text)
        prev_is_content = is_content
