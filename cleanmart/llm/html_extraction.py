"""Main-text extraction from HTML using text-to-tag ratios (based on Weninger et al., 2010).

The text-to-tag ratio of each line is smoothed with a Gaussian kernel, and the results are split
into two clusters. Lines in the upper cluster are dense. Any container of dense text is a content
region, which preserves the headings and short paragraphs between dense lines. All regions are
kept, along with the text that follows the title.

Semantic markup also affects the ratios: text is excluded if it is in links, in boilerplate, under
a comment section heading, or outside an explicitly marked-up article.
"""

import re
from collections import Counter
from itertools import accumulate, compress
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from cleanmart.llm import arrays
from cleanmart.llm.html_lines import (
    HEADING_TAGS,
    LIST_AND_TABLE_TAGS,
    PARAGRAPH_TAGS,
    Block,
    Line,
    parse_lines,
)

_TEXT_TAGS = PARAGRAPH_TAGS | LIST_AND_TABLE_TAGS - {"td"}

# Lines above this link density are treated as navigation. Paragraphs have a higher limit.
MAX_LINK_SHARE = 0.5
MAX_PARAGRAPH_LINK_SHARE = 0.9

# Up to this length, text outside paragraphs, headings and lists is a label, such as "Legal".
MAX_LABEL_CHARS = 40

# Minimum number of sibling blocks starting with a byline ("Kim, 2 days ago") in a comment thread.
MIN_THREAD_LENGTH = 3
_BYLINE = re.compile(r".+ (?:today|yesterday|\w+ \w+ ago)\W*", re.IGNORECASE)

# Headings that introduce comment sections and related links.
_TRAILING_SECTION_HEADING = re.compile(
    r"[\d\W]*+(?:(?:readers?'? |user )?comments?|replies|(?<=\d )responses?"
    r"|leave a (?:comment|reply)|related (?:articles|posts|stories)"
    r"|comentarios|commentaires|kommentare)[\d\W]*+",
    re.IGNORECASE,
)


def smooth(ratios: np.ndarray, sigma: float) -> np.ndarray:
    """Smooth the ratios with a Gaussian kernel whose standard deviation is ``sigma`` lines."""
    radius = int(np.ceil(2 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    weighted, weights = (
        np.convolve(signal, kernel) for signal in (ratios, np.ones(len(ratios)))
    )
    return (weighted / weights)[radius:-radius]


def cluster_threshold(values: np.ndarray) -> float:
    """Split values into two minimum-variance clusters and return the upper cluster's minimum."""
    values = np.sort(values)
    n_below = np.arange(len(values))
    sum_below = np.cumsum(values) - values
    between_variance = (n_below * values.mean() - sum_below) ** 2 / np.maximum(
        n_below * (len(values) - n_below), 1
    )
    return values[np.argmax(between_variance)]


def _is_label(line: Line) -> bool:
    return len(line.text) <= MAX_LABEL_CHARS and line.block.tag not in _TEXT_TAGS


class _Page:
    """A parsed page's lines and the structure inferred from its markup."""

    def __init__(self, html: str):
        self.lines, self.blocks = parse_lines(html)
        self.chars = [max(len(line.text) - line.link_chars, 1) for line in self.lines]
        # Maps each block to its enclosing <article> or <main> element.
        self.declared: dict[Block | None, Block | None] = {None: None}
        teasers = self._teasers()
        for block in self.blocks:
            is_content_root = block.tag in ("article", "main") and block not in teasers
            self.declared[block] = (
                block if is_content_root else self.declared[block.parent]
            )
        self.unnamed_furniture = self._blurbs(teasers) | self._comments()

    def _teasers(self) -> set[Block]:
        """Find teasers for other pages: two or more article elements that start with a link."""
        teasers = set()
        for block in self.blocks:
            if block.tag == "article" and block.end > block.first:
                line = self.lines[block.first]
                if line.block.tag != "h1" and line.link_chars > MAX_LINK_SHARE * len(
                    line.text
                ):
                    teasers.add(block)
        return teasers if len(teasers) > 1 else set()

    def _blurbs(self, teasers: set[Block]) -> set[Block]:
        """Return teasers of at most two lines, unless they make up most of the page's text."""
        short_teasers = {block for block in teasers if block.end - block.first <= 2}
        teaser_chars = sum(
            sum(self.chars[block.first : block.end]) for block in short_teasers
        )
        return short_teasers if 2 * teaser_chars < sum(self.chars) else set()

    def _comments(self) -> set[Block]:
        """Detect user comments outside article elements by their bylines."""
        byline_blocks = []
        for block in self.blocks:
            in_article = self.declared[block] and self.declared[block].tag == "article"
            if block.end - block.first > 1 and not in_article:
                line = self.lines[block.first]
                if _is_label(line) and _BYLINE.fullmatch(line.text):
                    byline_blocks.append(block)
        sibling_counts = Counter(block.parent for block in byline_blocks)
        return {
            block
            for block in byline_blocks
            if sibling_counts[block.parent] >= MIN_THREAD_LENGTH
        }

    def _afterwords(self) -> list[bool]:
        """Flag the lines from a heading such as "3 comments" to the end of its section."""
        mask, section_end = [], 0
        for index, line in enumerate(self.lines):
            block = line.block
            if block.tag in HEADING_TAGS - {
                "h1"
            } and _TRAILING_SECTION_HEADING.fullmatch(line.text):
                while block.parent and block.end - block.first < 2:
                    block = block.parent
                section_end = max(section_end, block.end)
            mask.append(index < section_end)
        return mask

    def _frames(self, title_tags: set[str]) -> set[Block]:
        """Find the blocks that wrap the page or its article, regardless of class, id or role."""
        char_offsets = [0, *accumulate(self.chars)]
        wrappers, title_ancestors = set(), set()
        for block in reversed(self.blocks):
            if block.tag in title_tags or block in title_ancestors:
                title_ancestors.add(block.parent)
            has_most_text = (
                2 * (char_offsets[block.end] - char_offsets[block.first])
                > char_offsets[-1]
            )
            is_article = block in title_ancestors and (
                has_most_text or block.tag == "article"
            )
            if block.tag in ("nav", "header", "footer", "aside"):
                wrappers.discard(block)
            elif (
                is_article or block in wrappers or block.tag in ("html", "body", "main")
            ):
                wrappers.update((block, block.parent))
        return wrappers

    def _ranks(self, title_tags: set[str]) -> list[int]:
        """Rank each line: 0 in boilerplate or links, 2 in <main>, 3 in <article>, otherwise 1."""
        wrappers = self._frames(title_tags)
        in_boilerplate = {None: False}
        for block in self.blocks:
            is_boilerplate = block.is_furniture or block in self.unnamed_furniture
            in_boilerplate[block] = (
                in_boilerplate[block.parent] or is_boilerplate and block not in wrappers
            )
            if (
                block.tag in HEADING_TAGS
                and self.declared[block]
                and block.parent.is_header()
            ):
                in_boilerplate[block] = in_boilerplate[block.parent.parent]

        def rank_line(line: Line, in_trailing_section: bool) -> int:
            block = line.block
            content_root = self.declared[line.block]
            max_share = (
                MAX_PARAGRAPH_LINK_SHARE
                if block.tag in PARAGRAPH_TAGS
                else MAX_LINK_SHARE
            )
            is_link_heavy = line.link_chars > max_share * len(line.text)
            is_title = content_root and block.tag == "h1"
            if (
                in_boilerplate[block]
                or in_trailing_section
                or is_link_heavy
                and not is_title
            ):
                return 0
            return 1 if not content_root else 2 if content_root.tag == "main" else 3

        return list(map(rank_line, self.lines, self._afterwords()))

    def candidates(self) -> tuple[np.ndarray, int | None]:
        """Return a mask of candidate content lines and the index of the first one after the title.

        That line sets the minimum rank, since its markup is the most specific that the page uses
        for its article.
        """
        ranks = self._ranks({"h1"})
        if not any(
            line.block.tag in PARAGRAPH_TAGS for line in compress(self.lines, ranks)
        ):
            # All prose was classified as boilerplate, so the title may be a lower-level heading.
            ranks = self._ranks(HEADING_TAGS)
        titles = [
            i
            for i, line in enumerate(self.lines)
            if ranks[i] and line.block.tag == "h1"
        ]
        title = max(titles, key=ranks.__getitem__, default=len(ranks))
        lead = next(
            (i for i in range(title + 1, len(ranks)) if ranks[i] >= ranks[title]), None
        )
        return (
            np.array(ranks) >= (max([1, *ranks]) if lead is None else ranks[lead]),
            lead,
        )

    def containers(self) -> list[Block]:
        """Return each line's container: the block that groups it with adjacent body text."""
        root, *descendants = self.blocks
        container_by_block = {root: root}
        for block in descendants:
            content_root = self.declared[block]
            is_text_block = block.tag in _TEXT_TAGS
            if content_root and (
                content_root.tag == "article" or content_root is block
            ):
                container_by_block[block] = content_root
            elif (
                is_text_block
                or block.tag in ("section", "figure")
                or block.end - block.first < 2
            ):
                container_by_block[block] = container_by_block[block.parent]
            else:
                container_by_block[block] = block
        return [container_by_block[line.block] for line in self.lines]

    def is_headed(self, block: Block | None) -> bool:
        """Return whether a block other than <html> or <body> starts with an <h1> or <h2>."""
        is_section = block is not None and block.tag not in ("html", "body")
        return is_section and self.lines[block.first].block.tag in ("h1", "h2")

    def title_before(self, start: int, candidate_mask: np.ndarray) -> int | None:
        """Return the title's line index for a region that begins without one at line ``start``.

        The title is the preceding candidate line if that is an <h1>, or else the opening heading
        of an enclosing article block.
        """
        block = self.lines[start].block
        if block.tag == "h1":
            return None
        preceding = np.flatnonzero(candidate_mask[:start])
        if len(preceding) and self.lines[preceding[-1]].block.tag == "h1":
            return preceding[-1]
        while block:
            if block.is_story() and self.is_headed(block):
                return block.first
            block = block.parent
        return None


def _content_region_mask(
    page: _Page, containers: list[Block], seeds: set[Block], candidate_mask: np.ndarray
) -> np.ndarray:
    """Return a mask covering the first through the last line of each container in ``seeds``.

    Siblings with the same tag and class are included, since ads can split an article across them.
    Siblings without a class must share the same title and directly follow the interruption.
    """
    sibling_key = attrgetter("parent", "tag", "name")
    seed_keys = {sibling_key(seed) for seed in seeds if seed.tag != "article"}
    shared_title_keys = {
        sibling_key(s)
        for s in seeds
        if page.is_headed(s.parent) and not page.is_headed(s)
    }
    spans: dict[Block, list[int]] = {}
    previous = None
    for index, block in enumerate(containers):
        follows_region = (
            block in spans or previous in spans and not candidate_mask[index - 1]
        )
        is_continuation = follows_region and sibling_key(block) in shared_title_keys
        if (
            block in seeds
            or sibling_key(block) in seed_keys
            and (block.name or is_continuation)
        ):
            spans.setdefault(block, [index, index])[1] = index + 1
        previous = block if candidate_mask[index] else previous
    return arrays.span_mask(*np.transpose(list(spans.values())), len(containers))


def main_text(html: str | None, sigma: float = 1.0) -> str:
    """Return the text blocks of a page's content regions, in order and joined by blank lines."""
    page = _Page(html or "")
    lines, (candidate_mask, lead) = page.lines, page.candidates()
    if not candidate_mask.any():
        return ""
    chars = np.array(page.chars) * candidate_mask
    smoothed = (
        smooth(chars / [max(line.tags, 1) for line in lines], sigma) * candidate_mask
    )
    dense_mask = (smoothed >= cluster_threshold(smoothed)) & candidate_mask

    # Labels are dense only due to smoothing, so they do not seed regions and are kept only in one.
    prose_mask = candidate_mask & ~np.array(list(map(_is_label, lines)))
    containers = page.containers()
    seeds = set(compress(containers, dense_mask & prose_mask)) or set(
        compress(containers, dense_mask)
    )
    selected = (
        _content_region_mask(page, containers, seeds, candidate_mask) & candidate_mask
    )
    # Keep even short text after the title, unless a later <h1> shows that was the site title.
    first = np.argmax(selected)
    if lead is not None and (first < lead or lines[first].block.tag != "h1"):
        selected = (
            _content_region_mask(
                page, containers, seeds | {containers[lead]}, candidate_mask
            )
            & candidate_mask
        )
    first, last = np.flatnonzero(selected)[[0, -1]]
    selected[first:last] |= prose_mask[first:last]
    if (title := page.title_before(first, candidate_mask)) is not None:
        selected[title] = True
    return "\n\n".join(lines[index].text for index in np.flatnonzero(selected))


def extract_main_text(pages_df: DataFrame, sigma: float = 1.0) -> DataFrame:
    """Extract the main text from ``html`` into a ``text`` column, replacing any existing one.

    Character references are decoded, whitespace within a block is collapsed, and blocks are
    trimmed and joined by two newlines. Each page is parsed independently and in full, without a
    shuffle, so duplicate rows get identical results. All content regions are kept, in document
    order. A null page or one without content yields an empty string, and empty input yields an
    empty result.
    """

    def extract_batch(html: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py(), sigma) for page in html], pa.string())

    return pages_df.withColumn(
        "text", arrow_udf(extract_batch, "string")(col("html").cast("string"))
    )
