"""Markup heuristics that classify page elements where site-wide statistics are not enough.

Ads and user comments vary between pages just as articles do, and a single-page site has no
repeated template to detect.
"""

import re

from bandwatch.llm.page_outline import Element

# Tags, ARIA roles and class name keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form menu nav object select svg video".split()
)
_BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner complementary contentinfo dialog menu menubar navigation
    search""".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent
    cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination
    popup promo related replies reply share sidebar social sponsor sponsored subscribe""".split()
)
_STATE_WORDS = frozenset("has no with without category tag".split())

_NAME_PART_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def is_side_matter(tag: str, attributes: dict[str, str]) -> bool:
    """Return whether an element is hidden or marked up as boilerplate (menu, ad, comment, etc.)."""
    if tag in _BOILERPLATE_TAGS:
        return True
    if not attributes:
        return False
    # Check ids only on some tags: the id of a heading, or a span in it, usually repeats its text.
    names = attributes.get("class", "").split()
    if tag in ("div", "section", "ul", "ol", "table", "td", "p"):
        names += attributes.get("id", "").split()
    return (
        any(map(_is_boilerplate_name, names))
        or attributes.get("role") in _BOILERPLATE_ROLES
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or (
            "style" in attributes
            and bool(_HIDDEN_STYLE_PATTERN.search(attributes["style"]))
        )
    )


def is_header(element: Element) -> bool:
    names = {element.attributes.get("id"), *element.attributes.get("class", "").split()}
    return element.tag == "header" or not names.isdisjoint(
        ["header", "site-header", "topbar"]
    )


def is_declared_main(element: Element) -> bool:
    attributes = element.attributes
    return (
        element.tag in ("article", "main")
        or attributes.get("role") in ("article", "main")
        or attributes.get("itemprop") == "articleBody"
    )


def _is_boilerplate_name(name: str) -> bool:
    """Match names like ``left-sidebar``, but not ``has-sidebar`` or a generated ``x3ad7``."""
    parts = (part.rstrip("0123456789") for part in re.split("[-_]", name))
    words = {
        word.lower()
        for part in parts
        if part.isalpha()
        for word in _NAME_PART_PATTERN.findall(part)
    }
    return bool(words & _BOILERPLATE_WORDS) and not words & _STATE_WORDS
