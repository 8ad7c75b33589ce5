"""Extract the main text of web pages using text-to-tag ratios.

Article content has a high text-to-tag ratio, while boilerplate has a low one. Each line's ratio is
smoothed with its neighbours', and the lines are clustered into a high and a low group (Weninger,
Hsu and Han, "CETR: content extraction via tag ratios", WWW 2010). The high-ratio lines determine
which regions of the page are content. Regions are selected as a whole, so that headings and short
paragraphs stay with their article.
"""

from collections import Counter
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from shelfwise.llm.batches import Results, map_slices
from shelfwise.llm.html_lines import HEADING_TAGS, PROSE_TAGS, Block, Line, parse_lines

# Lines with a larger fraction of their text inside links are treated as navigation.
MAX_LINK_DENSITY = 0.7

# Stricter link density limit for containers within an article that have at most TEASER_CHARS.
TEASER_LINK_DENSITY = 0.15
TEASER_CHARS = 200

# Weight multipliers for text inside a main or article element, and for text in the title's region.
DECLARED_WEIGHT = 8
TITLED_WEIGHT = 3

_ROOT_TAGS = ("html", "body")
_SELF_CONTAINED_TAGS = (*_ROOT_TAGS, "article", "main")


def extract_pages(pages: DataFrame, sigma: float = 1.0) -> DataFrame:
    """Extract the main text from each page's ``html``.

    Returns ``page_id``, ``url``, ``text`` and ``n_chars`` for every input row, including
    duplicates. Other columns are ignored. ``sigma`` is the smoothing width, in lines.

    Null HTML and pages without content produce empty text; null IDs and URLs pass through. Pages
    of any length are processed in full, without a shuffle, and malformed markup is parsed on a
    best-effort basis. Empty input produces no rows.
    """

    def extract_batch(batch: pa.RecordBatch) -> Results:
        return {
            "text": [
                extract_main_text(html or "", sigma)
                for html in batch["html"].to_pylist()
            ]
        }

    texts = map_slices(
        pages.select("page_id", "url", "html"), extract_batch, "text string", "html"
    )
    return texts.withColumn("n_chars", length("text").cast("long"))


def extract_main_text(html: str, sigma: float = 1.0) -> str:
    """Return a page's content, one line per block, with whitespace collapsed and entities decoded."""
    lines, blocks = parse_lines(html)
    contexts = _resolve_block_contexts(blocks)
    weighted_chars = [
        contexts[line.block].weight * (len(line.text) - line.link_chars)
        for line in lines
    ]
    if not any(weighted_chars):
        return ""
    ratios = np.array(weighted_chars) / [max(line.tags, 1) for line in lines]
    smoothed = gaussian_smooth(ratios, sigma)
    threshold = min(two_means_threshold(smoothed), smoothed[ratios > 0].max())

    region_scores: Counter[Block] = Counter()
    for index in np.flatnonzero(smoothed >= threshold):
        region_scores[contexts[lines[index].block].region] += weighted_chars[index]
    region_scores = +region_scores
    best_region = max(region_scores, key=region_scores.get)
    # Flag the lines that reach the threshold when given the same weight as the best region.
    weights = np.array([max(contexts[line.block].weight, 1) for line in lines])
    is_dense = ratios / weights * contexts[best_region].weight >= threshold
    regions = _select_article_regions(
        best_region, list(compress(lines, is_dense)), blocks, contexts
    )
    content = _content_blocks(best_region, regions, region_scores, blocks, contexts)

    keep_mask = [line.block in content and _is_content_line(line) for line in lines]
    # A title is often just outside the element that contains the paragraphs.
    for index in reversed(range(len(lines) - 1)):
        block = lines[index].block
        keep_mask[index] |= (
            keep_mask[index + 1]
            and block.tag in HEADING_TAGS
            and weighted_chars[index] > 0
        )
    return "\n".join(line.text for line, keep in zip(lines, keep_mask) if keep)


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Smooth the values with a Gaussian kernel, zero-padding both ends."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius : radius + len(values)]


def two_means_threshold(values: np.ndarray) -> float:
    """Return the upper cluster's minimum, for the split that minimizes within-cluster variance.

    A zero is appended to the values, so that a page containing only content is not split in two.
    """
    sorted_values = np.sort(np.append(values, 0.0))
    sums = np.cumsum(np.sqrt(sorted_values))
    n_lower = np.arange(1, len(sorted_values))
    n_upper = len(sorted_values) - n_lower
    separation = (
        n_lower
        * n_upper
        * ((sums[-1] - sums[:-1]) / n_upper - sums[:-1] / n_lower) ** 2
    )
    return sorted_values[separation.argmax() + 1]


@dataclass(frozen=True)
class _BlockContext:
    """A block's region and text weight, derived from the block and its ancestors."""

    region: Block
    furniture: bool = False
    declared: bool = False

    @property
    def weight(self) -> int:
        if self.furniture:
            return 0
        region = self.region
        has_title = region.tag not in _ROOT_TAGS and (
            region.holds_title or _is_title_sibling(region)
        )
        return DECLARED_WEIGHT**self.declared * TITLED_WEIGHT**has_title


def _is_title_sibling(block: Block) -> bool:
    """Return whether the block and the title share a parent other than the page root."""
    return (
        bool(block.parent)
        and block.parent.headed
        and block.parent.tag not in _ROOT_TAGS
    )


def _resolve_block_contexts(blocks: list[Block]) -> dict[Block, _BlockContext]:
    """Map each block to its context.

    A block's region is its enclosing article, or else the innermost multi-line container.
    """
    page = blocks[0]
    contexts = {page: _BlockContext(page)}
    for block in blocks[1:]:
        parent_ctx = contexts[block.parent]
        is_boilerplate = block.furniture and not _is_page_wrapper(block, page)
        is_container = block.lines > 1 and (
            block.tag not in PROSE_TAGS or block.tag == "td"
        )
        starts_region = parent_ctx.region.tag != "article" and (
            is_container or block.tag == "article"
        )
        region = block if starts_region else parent_ctx.region
        in_content_tag = parent_ctx.declared or block.tag in ("article", "main")
        contexts[block] = _BlockContext(
            region, parent_ctx.furniture or is_boilerplate, in_content_tag
        )
    return contexts


def _is_page_wrapper(block: Block, page: Block) -> bool:
    """Return whether an apparent form or sidebar is actually a page-level layout wrapper."""
    if block.tag not in ("div", "form", "section") or block.lines < 2:
        return False
    is_central = (
        block.holds_title if page.holds_title else block.lines >= 0.9 * page.lines
    )
    return is_central and 2 * block.chars > page.chars


def _select_article_regions(
    best_region: Block,
    dense_lines: list[Line],
    blocks: list[Block],
    contexts: dict[Block, _BlockContext],
) -> set[Block]:
    """Return the best region and its siblings of any kind that contain high-ratio lines.

    An article or main element is self-contained. Unless a title or main element groups the
    siblings, a link list ends the article, blocks before the title's region are excluded, and a
    trailing container with only one high-ratio line is treated as a side note.
    """
    wrapper = best_region
    while (
        wrapper.tag not in _SELF_CONTAINED_TAGS
        and wrapper.parent.lines == best_region.lines
    ):
        wrapper = wrapper.parent
    if wrapper.tag in _SELF_CONTAINED_TAGS:
        return {best_region}
    # For each block, find the maximum number of high-ratio lines in any one region within it.
    parent_region = contexts[wrapper.parent].region
    regions = ((line.block, contexts[line.block].region) for line in dense_lines)
    dense_counts = Counter(
        block if region is parent_region else region for block, region in regions
    )
    for block in reversed(blocks):
        dense_counts[block.parent] = max(
            dense_counts[block.parent], dense_counts[block]
        )

    siblings = [block for block in blocks if block.parent is wrapper.parent]
    index = siblings.index(wrapper)
    enclosed = _is_title_sibling(wrapper) or contexts[wrapper].declared
    preceding = (
        [] if best_region.holds_title and not enclosed else reversed(siblings[:index])
    )
    selected = {best_region}
    for candidates, min_lines in (
        (preceding, 1),
        (siblings[index + 1 :], 1 if enclosed else 2),
    ):
        for block in candidates:
            if contexts[block].furniture:
                continue
            if block.link_chars > MAX_LINK_DENSITY * block.chars:
                if not enclosed:
                    break
            elif dense_counts[block] >= min_lines:
                selected.add(block)
            if block.holds_title and candidates is preceding:
                break
    return selected


def _content_blocks(
    best_region: Block,
    article_regions: set[Block],
    region_scores: Counter[Block],
    blocks: list[Block],
    contexts: dict[Block, _BlockContext],
) -> set[Block]:
    """Return the blocks in the article's regions and in continuations of the best region's kind."""
    excluded = _find_inset_blocks(blocks)
    blocks = [block for block in blocks if not contexts[block].furniture]
    if best_region.tag in _ROOT_TAGS:
        excluded |= _find_peripheral_blocks(best_region, blocks, region_scores)
    content: set[Block] = set()
    for block in blocks:
        if block.kind == best_region.kind:
            continues = bool(block.style_class) and (
                block in region_scores or _is_title_sibling(block)
            )
            is_content = block.tag == "section" or continues
        else:
            is_content = block.parent in content and block not in excluded
        if is_content or block in article_regions:
            content.add(block)
    return content


def _find_inset_blocks(blocks: list[Block]) -> set[Block]:
    """Find link-heavy containers embedded in the text, such as ads and related-article links.

    Containers of the kind that holds most of their parent's non-boilerplate text are never insets.
    """
    chars_by_kind: Counter[tuple] = Counter()
    boilerplate_chars: Counter[Block] = Counter()
    for block in blocks:
        chars_by_kind[block.kind] += block.chars
        boilerplate_chars[block.parent] += block.furniture * block.chars

    def is_inset(div: Block) -> bool:
        max_density = (
            TEASER_LINK_DENSITY if div.chars <= TEASER_CHARS else MAX_LINK_DENSITY
        )
        is_minority = (
            2 * chars_by_kind[div.kind]
            < div.parent.chars - boilerplate_chars[div.parent]
        )
        return is_minority and div.link_chars > max_density * div.chars

    candidates = (
        block for block in blocks if block.tag == "div" and not block.holds_title
    )
    return set(filter(is_inset, candidates))


def _find_peripheral_blocks(
    page: Block, blocks: list[Block], region_scores: Counter[Block]
) -> set[Block]:
    """Find the containers before and after an article that has no enclosing element."""

    def is_content(block: Block) -> bool:
        is_dense = block.lines == 1 and 2 * block.chars * page.lines >= page.chars
        return is_dense or block in region_scores or _is_running_text(block)

    children = [block for block in blocks if block.parent is page]
    content_idx = [index for index, block in enumerate(children) if is_content(block)]
    outside = (
        children[: content_idx[0]] + children[content_idx[-1] + 1 :]
        if content_idx
        else children
    )
    return {block for block in outside if block.tag not in PROSE_TAGS}


def _is_running_text(block: Block) -> bool:
    return block.tag == "p" or block.tag in HEADING_TAGS


def _is_content_line(line: Line) -> bool:
    return _is_running_text(line.block) or line.link_chars <= MAX_LINK_DENSITY * len(
        line.text
    )
