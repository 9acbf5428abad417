"""Tag, attribute and heading heuristics for boilerplate such as menus, ads and comments."""

import re
from collections.abc import Mapping

# Tags, ARIA roles and class/id keywords that indicate boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
AD_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement adverts promo sponsored".split()
)
_BOILERPLATE_KEYWORDS = AD_KEYWORDS | frozenset(
    "alert aside banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright "
    "disclaimer discussion foot footer gdpr header masthead menu modal nav navbar navigation "
    "newsletter notice pager pagination popup related replies reply share side sidebar signup "
    "social sponsor subscribe teaser toolbar topbar widget".split()
)

# Matches the full text of a heading or label that introduces boilerplate.
_BOILERPLATE_HEADING = re.compile(
    r"(?:(?:\d+ )?(?:readers?'? |user )?comments?(?: \(\d+\))?|\d+ (?:replies|responses)"
    r"|leave a (?:comment|reply)|related(?: articles| links| posts| stories)?|share(?: this)?"
    r"|advertisements?|sponsored(?: content| links)?|newsletter|subscribe|navigation)[:.]?",
    re.IGNORECASE,
)
_COPYRIGHT_LINE = re.compile(
    r"(?:©|copyright (?:©|\(c\)|\d{4}\b)).{0,100}", re.IGNORECASE
)

_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifiers such as "no-sidebar" or "comments-open" describe an option, not the element's purpose.
_MODIFIER_CLASS = re.compile(
    r"\b(?:has|no|with|without|tag|category)[-_]\S+|\b\w+-(?:enabled|free|open)\b"
)


def markup_cues(tag: str, attributes: Mapping[str, str]) -> frozenset[str]:
    """Return an element's boilerplate cues, ignoring its id. Custom tags count as class names."""
    cues = name_cues(tag) if "-" in tag else _BOILERPLATE_TAGS & {tag}
    for name, value in attributes.items():
        if name in ("class", "itemprop"):
            cues |= name_cues(value)
        elif name == "role":
            cues |= _BOILERPLATE_ROLES & {value}
        elif name == "aria-label" and is_boilerplate_heading(value):
            cues |= {value.lower()}
    return cues


def name_cues(names: str) -> frozenset[str]:
    """Return the boilerplate keywords in a class list or id."""
    return _BOILERPLATE_KEYWORDS.intersection(
        split_name_words(_MODIFIER_CLASS.sub("", names)) if names else ()
    )


def split_name_words(names: str) -> list[str]:
    """Split names like `cookieNotice` or `ad-slot` into lowercase words."""
    return [word.lower() for word in _NAME_PART.findall(names)]


def is_boilerplate_heading(text: str) -> bool:
    """Return whether the entire text is a boilerplate heading, such as "12 comments"."""
    return bool(_BOILERPLATE_HEADING.fullmatch(text))


def is_copyright_line(text: str) -> bool:
    """Return whether the text is a short copyright notice."""
    return bool(_COPYRIGHT_LINE.fullmatch(text))
