"""Detect boilerplate such as menus, ads, notices and comments from a page's markup."""

from orderflow.llm.html_blocks import HEADINGS, Element, Page
from orderflow.llm.html_cues import is_boilerplate_heading, name_cues, split_name_words

# Class and id keywords for layout wrappers and for sidebars.
_LAYOUT_CUES = frozenset("container layout wrap wrapper".split())
_SIDEBAR_CUES = frozenset("side sidebar".split())


def find_boilerplate(page: Page) -> list[bool]:
    """Return a flag per element indicating whether it is in a region marked up as boilerplate."""
    cues = [frozenset()]
    total_prose_len = page.elements[0].prose
    for element, in_boilerplate_section in zip(
        page.elements[1:], _find_boilerplate_sections(page)
    ):
        inherited_cues = cues[element.parent]
        if (
            inherited_cues == {"header"}
            and element.in_article
            and element.tag in HEADINGS
        ):
            inherited_cues = frozenset()
        own_cues = _get_boilerplate_cues(element, page) | (
            {"caption"} if in_boilerplate_section else set()
        )
        cues.append(
            inherited_cues
            if _wraps_article(element, own_cues, total_prose_len)
            else inherited_cues | own_cues
        )
    return [bool(element_cues) for element_cues in cues]


def _get_boilerplate_cues(element: Element, page: Page) -> frozenset[str]:
    cues = element.cues
    if element.name and not _is_named_after_heading(element, page):
        cues |= name_cues(element.name)
    return cues - {"header"} if element.tag in HEADINGS else cues


def _is_named_after_heading(element: Element, page: Page) -> bool:
    """Return whether the id is an anchor slug of the section heading, such as "side-effects"."""
    if not element.n_blocks or element.tag != "section" and element.tag not in HEADINGS:
        return False
    id_words = split_name_words(element.name)
    first_block = page.blocks[element.first_block]
    is_heading = page.elements[first_block.element].tag in HEADINGS
    return (
        is_heading
        and len(id_words) > 1
        and id_words == split_name_words(first_block.text)
    )


def _find_boilerplate_sections(page: Page) -> list[bool]:
    """Flag each non-root element that is or follows a boilerplate heading like "12 comments".

    The heading applies to its following siblings, up to the next heading of equal or higher rank.
    """
    flags, heading_by_parent = [], {}
    for element in page.elements[1:]:
        if element.tag in HEADINGS and element.tag <= heading_by_parent.get(
            element.parent, "h6"
        ):
            heading_by_parent.pop(element.parent, None)
            is_subheading = element.tag != "h1" and element.n_blocks > 0
            if is_subheading and is_boilerplate_heading(
                page.blocks[element.first_block].text
            ):
                heading_by_parent[element.parent] = element.tag
        flags.append(element.parent in heading_by_parent)
    return flags


def _wraps_article(
    element: Element, cues: frozenset[str], total_prose_len: int
) -> bool:
    """Return whether the element wraps the main content.

    A form or "sidebar-layout" container around the article is layout, not boilerplate.
    """
    if element.has_main or element.has_title:
        return element.has_main or element.prose > 0.5 * total_prose_len
    if not cues or element.prose <= 0.9 * total_prose_len:
        return False
    name_words = split_name_words(f"{element.classes} {element.name}")
    return (
        element.tag == "form"
        or cues <= _SIDEBAR_CUES
        and not _LAYOUT_CUES.isdisjoint(name_words)
    )
