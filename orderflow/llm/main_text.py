"""Main text extraction from web pages using tag-path ratios.

Based on Wu et al., "Web News Extraction via Path Ratios" (2013). An article's paragraphs share the
same tag path from the root and are long and punctuated, unlike menus and captions.

1. Aggregate: sum the text length and punctuation count of each path's blocks, excluding links.
2. Smooth: propagate each path's statistics to its ancestors, decaying at each level. Each path
   then inherits from its highest-scoring ancestor, so that headings, lists and quotations inside
   an article score like its paragraphs.
3. Fuse: combine the totals and per-block ratios of both statistics into one score.
4. Threshold: keep the blocks whose paths score close enough to the maximum.

Text that the markup identifies as navigation, advertising or comments is ignored. Pages are
processed independently, so no shuffle is needed.
"""

import re
from dataclasses import dataclass
from math import sqrt
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from orderflow.llm.batches import map_text_blocks
from orderflow.llm.columns import text_or_empty, expand_struct
from orderflow.llm.furniture import find_boilerplate
from orderflow.llm.html_blocks import HEADINGS, Block, Element, Page, parse_page
from orderflow.llm.html_cues import is_copyright_line

_SENTENCE_MARKS = ".,;:!?。，、；！？،؟।"
_PROSE_TAGS = frozenset("blockquote dl ol p pre ul".split())
_LINKABLE = frozenset("li p".split())
_SERIAL_NUMBER = re.compile(r"[-_][0-9]+")
_BYLINE_LENGTH = 60


@dataclass(frozen=True)
class PathSettings:
    """Settings for scoring tag paths.

    Statistics are multiplied by `decay` for each level they propagate upward. A path is content if
    it scores at least `threshold` times the best score. A block whose link density exceeds
    `max_link_share` contributes no statistics, and is kept only if it is a paragraph or list item
    between prose blocks on the same path. If the page has `article` or `main` elements, text outside
    them is weighted by `outside_article`. Otherwise, text outside the section containing the title
    is weighted by `away_from_title`.
    """

    decay: float = 0.3
    threshold: float = 0.45
    max_link_share: float = 0.7
    outside_article: float = 0.01
    away_from_title: float = 0.5


def extract_main_text(
    pages: DataFrame, settings: PathSettings = PathSettings()
) -> DataFrame:
    """Add a `text` column with the content blocks of each full `html` page, separated by blank lines.

    Null, empty or boilerplate-only HTML yields an empty text. Malformed markup is parsed on a
    best-effort basis, tied paths are all kept, and duplicate rows get identical results.
    """

    def extract_batch(htmls: pa.Array) -> tuple:
        return ([main_text(html, settings) for html in htmls.to_pylist()],)

    return expand_struct(
        pages, map_text_blocks(text_or_empty("html"), extract_batch, "text string")
    )


def main_text(html: str, settings: PathSettings = PathSettings()) -> str:
    """Extract the main text from a single HTML page."""
    page = parse_page(html)
    is_boilerplate = find_boilerplate(page)
    paths, path_ids = _build_tag_paths(page)

    def get_tag(block: Block) -> str:
        return page.elements[block.element].tag

    def is_prose(block: Block) -> bool:
        has_low_link_density = len(block.unlinked) >= (
            1 - settings.max_link_share
        ) * len(block.text)
        return has_low_link_density or get_tag(block) == "h1"

    blocks = [
        block
        for block in page.blocks
        if not is_boilerplate[block.element]
        and (
            page.elements[block.element].in_article or not is_copyright_line(block.text)
        )
    ]
    prose_blocks = {
        index: block for index, block in enumerate(blocks) if is_prose(block)
    }
    weights = _compute_element_weights(page, list(prose_blocks.values()), settings)
    for index, block in prose_blocks.items():
        path = paths[path_ids[block.element]]
        text = block.unlinked
        path.extent = range(path.extent.start if path.extent else index, index + 1)
        block_stats = _Figures(1, len(text), sum(map(text.count, _SENTENCE_MARKS)))
        path.figures = path.figures.plus(
            block_stats, weights[block.element] * path.share
        )
    scores = _smoothed_scores(paths, settings.decay)
    min_score = settings.threshold * max(scores)

    content, precedes_content = [], False
    for index, block in reversed(list(enumerate(blocks))):
        is_within_prose = (
            get_tag(block) in _LINKABLE
            and index in paths[path_ids[block.element]].extent
        )
        if index not in prose_blocks and not is_within_prose:
            continue
        # Keep a heading that directly precedes content, regardless of its position in the DOM.
        is_content_heading = (
            precedes_content and get_tag(block) in HEADINGS and bool(block.unlinked)
        )
        is_content = (
            is_content_heading or scores[path_ids[block.element]] >= min_score > 0
        )
        if is_content:
            content.append(block.text)
        precedes_content = is_content and get_tag(block) != "h1"
    return "\n\n".join(reversed(content))


class _Figures(NamedTuple):
    n_blocks: float = 0
    length: float = 0
    marks: float = 0

    def plus(self, other: "_Figures", weight: float = 1) -> "_Figures":
        return _Figures(
            self.n_blocks + weight * other.n_blocks,
            self.length + weight * other.length,
            self.marks + weight * other.marks,
        )

    def fused(self) -> float:
        """Return the geometric mean of both totals, times the fourth root of its per-block value."""
        if not self.n_blocks:
            return 0.0
        geometric_mean = sqrt(self.length * (self.marks + self.length / 200))
        return geometric_mean * (geometric_mean / self.n_blocks) ** 0.25


@dataclass(slots=True)
class _TagPath:
    parent: int
    tag: str
    n_elements: int = 0
    n_posts: int = 0
    share: float = 1.0
    figures: _Figures = _Figures()
    extent: range = range(0)

    def is_thread(self) -> bool:
        """Return whether the path's elements are separate posts (e.g. comments), not parts of one."""
        return self.n_posts == self.n_elements > 1


def _build_tag_paths(page: Page) -> tuple[list[_TagPath], list[int]]:
    """Return the distinct tag paths, parents first, and the path index of each element.

    Each path segment is keyed by its tag, class or name, and direct child tags, which distinguishes
    layout columns. A thread's statistics are averaged over its posts.
    """
    paths = [_TagPath(0, "")]
    path_ids = [0]
    path_id_by_key = {}
    for element in page.elements[1:]:
        parent = path_ids[element.parent]
        name = element.classes or element.name
        key = (
            parent,
            element.tag,
            _SERIAL_NUMBER.sub("", name),
            frozenset(element.child_tags),
        )
        if key not in path_id_by_key:
            path_id_by_key[key] = len(paths)
            paths.append(_TagPath(parent, element.tag))
        path_ids.append(path_id_by_key[key])
        paths[path_id_by_key[key]].n_elements += 1
        paths[path_id_by_key[key]].n_posts += _is_post(element, page.blocks)
    for path in paths[1:]:
        path.share = paths[path.parent].share / (
            path.n_elements if path.is_thread() else 1
        )
    return paths, path_ids


def _is_post(element: Element, blocks: list[Block]) -> bool:
    """Return whether the element is an `article`, or a `div` or `section` with a byline-like start."""
    if element.tag not in ("div", "section") or element.n_blocks < 2:
        return element.tag == "article"
    first_text = blocks[element.first_block].text
    is_byline = len(first_text) <= _BYLINE_LENGTH and first_text[-1] not in ".!?"
    return is_byline and element.child_tags.isdisjoint(("h1", "h2", "h3"))


def _compute_element_weights(
    page: Page, blocks: list[Block], settings: PathSettings
) -> list[float]:
    """Return a weight per element, down-weighting those outside the article or title section."""
    elements = page.elements
    if any(elements[block.element].in_article for block in blocks):
        return [
            1 if element.in_article else settings.outside_article
            for element in elements
        ]
    in_title_section = [False]
    for element in elements[1:]:
        in_title_section.append(
            in_title_section[element.parent] or "h1" in element.child_tags
        )
    return [
        1 if is_inside else settings.away_from_title for is_inside in in_title_section
    ]


def _smoothed_scores(paths: list[_TagPath], decay: float) -> list[float]:
    # Bottom-up: add the decayed statistics of a path's best subtree to those of its direct children.
    child_stats = [_Figures()] * len(paths)
    best_subtree = [(0.0, _Figures())] * len(paths)
    subtree_scores = [0.0] * len(paths)
    for path_id in reversed(range(len(paths))):
        path = paths[path_id]
        subtree_stats = child_stats[path_id].plus(
            best_subtree[path_id][1], 1 if path.tag == "article" else decay
        )
        subtree_scores[path_id] = subtree_stats.fused()
        child_stats[path.parent] = child_stats[path.parent].plus(path.figures)
        best_subtree[path.parent] = max(
            best_subtree[path.parent], (subtree_scores[path_id], subtree_stats)
        )

    # Top-down: the root contains the whole page, so only its prose children inherit its score.
    context_scores = [0.0]
    for path, subtree_score in zip(paths[1:], subtree_scores[1:]):
        is_root_prose = path.parent == 0 and path.tag in _PROSE_TAGS
        inherited = (
            subtree_scores[0]
            if is_root_prose
            else 0.0 if path.is_thread() else context_scores[path.parent]
        )
        context_scores.append(max(subtree_score, inherited))
    return [
        max(path.figures.fused(), inherited)
        for path, inherited in zip(paths, context_scores)
    ]
