"""Extract the main text of web pages using composite text density.

An element's density is its characters per tag, penalized for links (Sun, Song and Liao 2011,
"DOM based content extraction via text density"). The container whose children have the largest
density sum is selected as the article. The minimum density on the path from that container to the
body is the threshold for including additional content.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length

from reeltide.llm.documents import sanitize_text
from reeltide.llm.html_tree import CONTAINERS, HEADINGS, Element, Page

# Tag names and class, id or role tokens that mark an element as boilerplate.
_BOILERPLATE_WORDS = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner nav navbar "
    "navigation menu menubar breadcrumb breadcrumbs pagination masthead footer contentinfo aside "
    "sidebar complementary widget related share sharing social form newsletter subscribe cookie "
    "cookies consent gdpr notice alert dialog popup modal comment comments replies".split()
)
_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Density sum multiplier within a headline's container, so short articles can still be selected.
_HEADLINE_WEIGHT = 6
# Fraction of the densest container's density sum that a sibling needs to continue the article.
_CONTINUATION_RATIO = 0.3
# Maximum length of text treated as a label, such as an author and date, rather than prose.
_LABEL_CHARS = 80


@dataclass
class _SubtreeStats:
    """Aggregated text and tag statistics for an element's subtree."""

    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    links: int = 0
    blocks: int = 0
    paragraphs: int = 0
    headings: int = 0
    landmarks: int = 0
    density: float = 0.0
    density_sum: float = 0.0


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return `page_id`, `url`, the article `text` and `n_chars` for each (page_id, url, html) row.

    Blocks are concatenated in document order and whitespace is collapsed to single spaces. Null or
    empty HTML and boilerplate-only pages produce empty text. Malformed markup is parsed on a
    best-effort basis, with no length or depth limit. Null ids, null URLs and duplicate rows are
    preserved, extra columns are ignored, and empty input returns no rows.
    """

    @arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array([main_text(html.as_py()) for html in html_batch], pa.string())

    text_df = pages.select(
        "page_id", "url", extract(sanitize_text("html")).alias("text")
    )
    return text_df.withColumn("n_chars", length("text").cast("long"))


def main_text(html: str) -> str:
    """Extract the article text from one page, breaking container ties by document order."""
    page = Page(html)
    page_stats = _compute_subtree_stats(page, page.elements)
    boilerplate = _find_boilerplate(page, page_stats)
    elements = [element for element in page.elements if element not in boilerplate]
    stats = _compute_subtree_stats(page, elements)
    link_ratio = max(page_stats[page.body].link_chars, 1) / max(
        page_stats[page.body].chars, 1
    )
    for element, element_stats in stats.items():
        element_stats.density = _composite_density(element_stats, link_ratio)
        if element.parent:
            stats[element.parent].density_sum += element_stats.density
    for element, text in page.texts:
        if (
            element.tag in CONTAINERS
            and element in stats
            and (chars := len(text.strip()))
        ):
            stats[element].density_sum += _composite_density(
                _SubtreeStats(chars), link_ratio
            )
    content = _select_content(elements, stats)
    fragments = (
        text for element, text in page.texts if element in content or text.isspace()
    )
    return " ".join("".join(fragments).split())


def _compute_subtree_stats(
    page: Page, elements: list[Element]
) -> dict[Element, _SubtreeStats]:
    stats = {element: _SubtreeStats() for element in elements}
    for element, text in page.texts:
        if element in stats:
            chars = len(text.strip())
            stats[element].chars += chars
            stats[element].link_chars += chars * element.in_link
    for element in reversed(elements[1:]):
        child_stats = stats[element]
        parent_stats = stats[element.parent]
        parent_stats.chars += child_stats.chars
        parent_stats.link_chars += child_stats.link_chars
        parent_stats.tags += child_stats.tags + 1
        parent_stats.links += child_stats.links + element.is_link()
        parent_stats.blocks += child_stats.blocks + (
            element.is_block and child_stats.chars > 0
        )
        parent_stats.paragraphs += child_stats.paragraphs + (element.tag == "p")
        parent_stats.headings += child_stats.headings + (element.tag in HEADINGS)
        parent_stats.landmarks += child_stats.landmarks + (
            element.tag == "main" or _is_headline(element, child_stats)
        )
    return stats


def _is_headline(element: Element, element_stats: _SubtreeStats) -> bool:
    """Check for an h1 with non-link text. A fully linked h1 is usually the site name."""
    return element.tag == "h1" and element_stats.link_chars < element_stats.chars


def _composite_density(element_stats: _SubtreeStats, page_link_ratio: float) -> float:
    if not element_stats.chars:
        return 0.0
    chars = element_stats.chars
    tags = max(element_stats.tags, 1)
    link_weight = (
        chars / max(chars - element_stats.link_chars, 1) * element_stats.link_chars
    )
    base = math.log(link_weight + page_link_ratio * chars + math.e)
    inverse_link_density = (
        chars / max(element_stats.link_chars, 1) * tags / max(element_stats.links, 1)
    )
    return chars / tags * math.log(inverse_link_density, base)


def _select_content(
    elements: list[Element], stats: dict[Element, _SubtreeStats]
) -> set[Element]:
    """Select the densest subtree, its continuation siblings and headline, excluding link lists."""
    densest = _find_densest_container(elements, stats)
    path = list(_path_to_body(densest))
    threshold = min(stats[element].density for element in path)
    min_density_sum = _CONTINUATION_RATIO * stats[densest].density_sum
    root = _expand_to_article(path, stats)
    preceding = [] if stats[root].landmarks else elements[: elements.index(root)]
    title = _find_preceding_title(root, stats)
    headlines = [title, *[e for e in preceding if _is_headline(e, stats[e])][-1:]]

    def is_article(element: Element) -> bool:
        element_stats = stats[element]
        if element is root or element in headlines:
            return True
        if element.parent is not root.parent or element_stats.density < threshold:
            return False
        matches_root = (element.tag, element.attributes) == (root.tag, root.attributes)
        root_is_section = bool(root.attributes or title) or root.tag == "section"
        return (
            matches_root
            and root_is_section
            and element_stats.density_sum >= min_density_sum
        )

    def is_link_list(element: Element) -> bool:
        element_stats = stats[element]
        is_sparse = (
            element_stats.density < threshold
            and element_stats.link_chars > 0.7 * element_stats.chars
        )
        # A div that is a single link is an ad or teaser; a linked heading, item or cell is not.
        is_banner = element.tag == "div" and not element_stats.headings
        is_list = element.is_block and element.tag != "p" and element_stats.links > 1
        return is_sparse and (is_banner or is_list)

    return _with_descendants(elements, is_article) - _with_descendants(
        elements, is_link_list
    )


def _find_densest_container(
    elements: list[Element], stats: dict[Element, _SubtreeStats]
) -> Element:
    headline_containers = {
        _find_headline_container(e, stats)
        for e in elements
        if _is_headline(e, stats[e])
    }
    boosted = _with_descendants(elements[1:], headline_containers.__contains__)
    containers = [e for e in elements if stats[e].blocks or e.tag in CONTAINERS]
    return max(
        containers,
        key=lambda e: stats[e].density_sum * _HEADLINE_WEIGHT ** (e in boosted),
    )


def _find_headline_container(
    headline: Element, stats: dict[Element, _SubtreeStats]
) -> Element:
    """Return the nearest enclosing container with more than just the headline and its labels."""
    container = headline.box
    max_header_chars = stats[headline].chars + _LABEL_CHARS
    while (
        container.tag == "div"
        and not stats[container].paragraphs
        and stats[container].chars <= max_header_chars
    ):
        container = container.parent.box
    return container


def _find_preceding_title(
    root: Element, stats: dict[Element, _SubtreeStats]
) -> Element | None:
    """Return the parent's leading heading, unless `root` starts with one of equal or higher rank."""
    if stats[root].landmarks or not (root.parent and stats[root].chars):
        return None
    candidate = _children_with_text(root.parent, stats)[0]
    leading_children = _children_with_text(root, stats)[:1]
    has_own_title = any(
        e.tag in HEADINGS and e.tag <= candidate.tag for e in leading_children
    )
    has_non_link_text = stats[candidate].link_chars < stats[candidate].chars
    return (
        candidate
        if candidate.tag in HEADINGS and has_non_link_text and not has_own_title
        else None
    )


def _expand_to_article(
    path: list[Element], stats: dict[Element, _SubtreeStats]
) -> Element:
    """Walk up to the article root, as the densest container may be just a section, list or quote."""
    for element in path:
        if element.tag == "article":
            return element
    for element in path[:-1]:
        if element.tag == "main" or stats[element].landmarks:
            return element
    return path[0].box


def _find_boilerplate(page: Page, stats: dict[Element, _SubtreeStats]) -> set[Element]:
    """Return the elements whose markup identifies them as boilerplate.

    If an article element contains the headline, those without one are treated as comments or
    teasers. Threads of user posts are also boilerplate. A container with the headline and most of
    the remaining text is kept as a layout wrapper, regardless of its name.
    """
    has_main_article = any(
        e.tag == "article" and stats[e].landmarks for e in page.elements
    )
    marked = set(filter(_is_marked_boilerplate, page.elements))
    wrappers = {
        element
        for element in marked
        if element.tag in {*CONTAINERS, "form"} and stats[element].landmarks
    }

    def is_definite_boilerplate(element: Element) -> bool:
        is_secondary_article = (
            has_main_article
            and element.tag == "article"
            and not stats[element].landmarks
        )
        return is_secondary_article or (element in marked and element not in wrappers)

    boilerplate = _with_descendants(page.elements, is_definite_boilerplate)
    boilerplate |= _find_comment_threads(page, boilerplate, stats)
    if not wrappers:
        return boilerplate
    content_stats = _compute_subtree_stats(
        page, [element for element in page.elements if element not in boilerplate]
    )
    small_wrappers = {
        e
        for e in wrappers - boilerplate
        if 2 * content_stats[e].chars <= content_stats[page.body].chars
    }
    return boilerplate | _with_descendants(page.elements, small_wrappers.__contains__)


def _find_comment_threads(
    page: Page, boilerplate: set[Element], stats: dict[Element, _SubtreeStats]
) -> set[Element]:
    """Find containers with only user posts and a label, provided prose precedes the first one."""

    def is_thread(element: Element) -> bool:
        if len(element.children) < 2 or stats[element].landmarks:
            return False
        post_lengths = [
            stats[e].chars for e in element.children if _is_user_post(e, stats)
        ]
        return (
            len(post_lengths) > 1
            and stats[element].chars - sum(post_lengths) <= _LABEL_CHARS
        )

    threads = _with_descendants(page.elements[1:], is_thread) - boilerplate
    prose_chars = 0
    for element, text in page.texts:
        if element in threads:
            break
        if not (
            element in boilerplate or element.in_link or element.block.tag in HEADINGS
        ):
            prose_chars += len(text.strip())
    return threads if prose_chars > _LABEL_CHARS else set()


def _is_user_post(element: Element, stats: dict[Element, _SubtreeStats]) -> bool:
    """Check for a leading byline: a linked name and date, or any name if the post ends in a link."""
    if element.tag not in ("article", "div", "li"):
        return False
    children = _children_with_text(element, stats)
    if len(children) < 2 or children[0].tag in HEADINGS:
        return False
    byline = stats[children[0]]
    footer = stats[children[-1]]
    has_date = 0 < byline.link_chars < byline.chars or children[1].tag == "time"
    has_reply_link = (
        len(children) > 2 and footer.link_chars == footer.chars <= _LABEL_CHARS
    )
    return (
        byline.chars <= _LABEL_CHARS
        and not byline.headings
        and (has_date or has_reply_link)
    )


def _is_marked_boilerplate(element: Element) -> bool:
    attributes = element.attributes
    if "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style") or ""
    ):
        return True
    names = " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
    tokens = {element.tag, *map(str.lower, _NAME_TOKEN_PATTERN.findall(names))}
    if "header" in tokens:
        return not element.in_article
    return not tokens.isdisjoint(_BOILERPLATE_WORDS)


def _with_descendants(
    elements: list[Element], predicate: Callable[[Element], bool]
) -> set[Element]:
    selected = set()
    for element in elements:
        if element.parent in selected or predicate(element):
            selected.add(element)
    return selected


def _children_with_text(
    parent: Element, stats: dict[Element, _SubtreeStats]
) -> list[Element]:
    return [child for child in parent.children if child in stats and stats[child].chars]


def _path_to_body(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent
