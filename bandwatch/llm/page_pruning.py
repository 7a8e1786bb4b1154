"""Main content extraction: map a page onto its site style tree and prune boilerplate subtrees."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from itertools import accumulate
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

from bandwatch.llm.page_outline import HEADING_TAGS, TextBlock, Element, OutlineParser
from bandwatch.llm.page_roles import is_declared_main, is_header, is_side_matter

# Descendants contribute to a node's importance with weight ATTENUATION ** n_styles.
ATTENUATION = 0.9

_LAYOUT_TAGS = set(
    "article aside body center div footer form header main nav section td".split()
)
_PROSE_TAGS = HEADING_TAGS | set(
    "blockquote dd dl dt li ol p pre table td th tr ul".split()
)
_DECLARED_MAIN_BONUS = 20
_COMPARABLE_SHARE = 1 / 3
_DOMINANT_SHARE = 0.75


class NodeStats(NamedTuple):
    """Site-wide statistics for a node. ``presentation`` and ``content`` are entropies in [0, 1]."""

    n_styles: int
    presentation: float
    content: float
    mean_prose: float


def signed_hash(text: str, seed: int = 0) -> int:
    return xxh3_64_intdigest(text.encode(), seed % 2**64) - 2**63


class Page:
    """A parsed page whose elements are mapped to ``nodes`` of the site style tree.

    A node is a path of tags and display attributes from the root. Siblings with the same tag and
    style signature share a node, so all article paragraphs on a site map to one node. Only layout
    elements with no class or id to distinguish them are keyed by position. ``frames`` maps each
    element to its container: the nearest layout element, which may be the element itself.
    """

    def __init__(self, html: str, site: int) -> None:
        outline = OutlineParser(is_side_matter).read(html)
        self.elements = outline.elements
        self.blocks = outline.blocks
        self.nodes: dict[Element | None, int] = {None: site}
        self.children: dict[Element | None, list[Element]] = defaultdict(list)
        self.frames: dict[Element, Element] = {}
        n_unstyled: Counter[Element] = Counter()
        for element in self.elements:
            tag = element.tag
            signature = _style_signature(element)
            parent = element.parent
            is_container = tag in _LAYOUT_TAGS or (signature and tag == "li")
            if not signature and tag in ("div", "td", "tr"):
                n_unstyled[parent] += 1
                signature = f":{n_unstyled[parent]}"
            self.nodes[element] = signed_hash(tag + signature, self.nodes[parent])
            self.children[parent].append(element)
            self.frames[element] = element if is_container else self.frames[parent]

    def prose_by_frame(self, blocks: Iterable[TextBlock]) -> Counter[Element]:
        """Count the non-link characters in each container, excluding nested containers."""
        prose_chars: Counter[Element] = Counter()
        for block in blocks:
            prose_chars[self.frames[block.element]] += (
                len(block.text) - block.linked_chars
            )
        return prose_chars

    def main_text(
        self, node_stats: Mapping[int, NodeStats], least_importance: float
    ) -> str:
        return "\n".join(
            block.text
            for block in _PagePruner(self, node_stats, least_importance).blocks()
        )


class _PagePruner:
    """Removes boilerplate from one page using its site's node statistics."""

    def __init__(
        self, page: Page, node_stats: Mapping[int, NodeStats], least_importance: float
    ) -> None:
        self._page = page
        self._least_importance = least_importance
        self._facts = {
            element: node_stats.get(page.nodes[element]) for element in page.elements
        }
        self._chars_before = [0, *accumulate(len(block.text) for block in page.blocks)]
        self._importance = self._greatest_importance()
        self._in_main = self._within(filter(is_declared_main, page.elements))

    def blocks(self) -> list[TextBlock]:
        """Return the text blocks of the main content, with noise and boilerplate removed."""
        boilerplate, wrappers = self._side_matter()
        scores = self._scores(self._outside(boilerplate - wrappers))
        if not scores:
            return []
        body = max(scores, key=scores.get)
        removed = (
            boilerplate | self._noise() | self._menus() | self._threads_after(body)
        )
        blocks = self._outside(removed.difference(_get_self_and_ancestors(body)))
        start, end = self._extent(body, blocks)
        return [block for index, block in blocks.items() if start <= index < end]

    def _greatest_importance(self) -> dict[Element, float]:
        """Compute the maximum composite importance in each subtree that contains text.

        A subtree is noise only if all of its nodes are. Nodes unique to this page have importance 1.
        """
        own_chars: Counter[Element] = Counter()
        for block in self._page.blocks:
            own_chars[block.element] += len(block.text)
        weighted_sums = defaultdict(float)
        max_importance = defaultdict(float)
        for element in filter(self._chars, reversed(self._page.elements)):
            composite = own_importance = 1.0
            if stats := self._facts[element]:
                own_importance = stats.content
                subtree_weight = ATTENUATION**stats.n_styles
                subtree_mean = (
                    weighted_sums[element] + own_importance * own_chars[element]
                ) / self._chars(element)
                composite = (
                    subtree_weight * subtree_mean
                    + (1 - subtree_weight) * stats.presentation
                )
            max_importance[element] = max(
                max_importance[element],
                composite,
                own_importance if own_chars[element] else 0,
            )
            if parent := element.parent:
                weighted_sums[parent] += self._chars(element) * composite
                max_importance[parent] = max(
                    max_importance[parent], max_importance[element]
                )
        return max_importance

    def _noise(self) -> set[Element]:
        """Find low-importance subtrees. Unstyled prose is removed only along with its container."""
        return {
            element
            for element, importance in self._importance.items()
            if importance < self._least_importance
            and (element.tag not in _PROSE_TAGS or _style_signature(element))
        }

    def _side_matter(self) -> tuple[set[Element], set[Element]]:
        """Return the elements marked up as boilerplate, and the subset that may wrap the article."""
        boilerplate, wrappers = set(), set()
        for element in reversed(self._page.elements):
            is_page_header = is_header(element) and element not in self._in_main
            if is_page_header or is_side_matter(element.tag, element.attributes):
                boilerplate.add(element)
            if element.tag in ("h1", "main") or element in wrappers:
                wrappers.update([element, element.parent])
        return boilerplate, {
            e
            for e in boilerplate & wrappers
            if e.tag in ("div", "form", "main", "article")
        }

    def _menus(self) -> set[Element]:
        """Find lists and layout elements with high link density, excluding table cells."""
        blocks = self._page.blocks
        cumulative_link_chars = [
            0,
            *accumulate(b.linked_chars * (b.element.tag != "h1") for b in blocks),
        ]
        return {
            e
            for e in self._page.elements
            if (e.tag in ("ul", "ol") or e.tag not in _PROSE_TAGS)
            and cumulative_link_chars[e.end_block]
            - cumulative_link_chars[e.first_block]
            > _DOMINANT_SHARE * self._chars(e)
        }

    def _threads_after(self, body: Element) -> set[Element]:
        """Find lists of item containers, such as comments or teasers, after the article body."""
        page = self._page
        containers = (page.frames[block.element] for block in page.blocks)
        last_body_index = max(
            index
            for index, container in enumerate(containers)
            if page.nodes[container] == page.nodes[body]
        )

        def is_item(element: Element) -> bool:
            if element.tag == "section" or page.frames[element] is not element:
                return False
            has_multiple_blocks = element.end_block - element.first_block > 1
            return has_multiple_blocks and page.blocks[
                element.first_block
            ].element.tag not in ("h2", "h3")

        return {
            element
            for element in page.elements
            if element.first_block > last_body_index
            and sum(map(self._chars, filter(is_item, page.children.get(element, ()))))
            > _DOMINANT_SHARE * self._chars(element)
        }

    def _scores(self, blocks: dict[int, TextBlock]) -> dict[Element, float]:
        """Score containers by importance and site-wide mean prose length. The body scores highest."""
        scores = {}
        for container, prose_chars in self._page.prose_by_frame(
            blocks.values()
        ).items():
            mean_prose = (
                stats.mean_prose if (stats := self._facts[container]) else prose_chars
            )
            bonus = _DECLARED_MAIN_BONUS if container in self._in_main else 1
            scores[container] = (
                (1 + mean_prose) * (0.01 + self._importance[container]) * bonus
            )
        return scores

    def _extent(self, body: Element, blocks: dict[int, TextBlock]) -> tuple[int, int]:
        """Return the block range of the main content, including the headline.

        Uses the enclosing ``<article>``, or else the lowest common ancestor of headline and body.
        If that is the root, or there is no headline, falls back to the body and similar siblings.
        """
        ancestors = _get_self_and_ancestors(body)
        headline = self._headline(body, blocks)
        content_roots = [e for e in ancestors if e.tag == "article"][:1]
        if not content_roots and headline is not None:
            content_roots = [e for e in ancestors[:-1] if e.first_block <= headline][:1]
        if not content_roots:
            scores = self._scores(blocks)
            nodes = self._page.nodes
            min_score = _COMPARABLE_SHARE * scores.get(body, 0)
            siblings = [
                e for e in scores if e.parent is body.parent and scores[e] >= min_score
            ]
            content_roots = [
                body,
                *siblings,
                *(e for e in scores if nodes[e] == nodes[body]),
            ]
        start = min(e.first_block for e in content_roots)
        return start if headline is None else min(start, headline), max(
            e.end_block for e in content_roots
        )

    def _headline(self, body: Element, blocks: dict[int, TextBlock]) -> int | None:
        """Return the block index of the last important ``<h1>`` before the end of the body.

        Falls back to a heading immediately before the body, or None.
        """
        headings = {
            index: block.element.tag
            for index, block in blocks.items()
            if index < body.end_block and block.element.tag in HEADING_TAGS
        }
        threshold = min(self._least_importance, self._importance[body])
        h1_indices = [index for index, tag in headings.items() if tag == "h1"]
        h1_indices = [
            index
            for index in h1_indices
            if self._importance[blocks[index].element] >= threshold
        ]
        same_style_siblings = (
            e
            for e in self._page.children[body.parent]
            if _style_signature(e) == _style_signature(body)
        )
        preceding_index = (
            min(e.first_block for e in same_style_siblings if e.tag == body.tag) - 1
        )
        return max(
            h1_indices, default=preceding_index if preceding_index in headings else None
        )

    def _chars(self, element: Element) -> int:
        return (
            self._chars_before[element.end_block]
            - self._chars_before[element.first_block]
        )

    def _within(self, roots: Iterable[Element]) -> set[Element]:
        subtree_elements = set(roots)
        for element in self._page.elements:
            if element.parent in subtree_elements:
                subtree_elements.add(element)
        return subtree_elements

    def _outside(self, roots: set[Element]) -> dict[int, TextBlock]:
        """Return the text blocks outside the given subtrees, keyed by block index."""
        excluded = self._within(roots)
        return {
            index: b
            for index, b in enumerate(self._page.blocks)
            if b.element not in excluded
        }


def _style_signature(element: Element) -> str:
    """Build a signature from an element's classes and id, masking numbers as they vary by page."""
    if not element.attributes:
        return ""
    names = f"{element.attributes.get('class', '')} {element.attributes.get('id', '')}"
    return "".join(f".{name}" for name in sorted(re.sub(r"\d+", "0", names).split()))


def _get_self_and_ancestors(element: Element) -> list[Element]:
    """Return an element and its ancestors, nearest first."""
    path = [element]
    while path[-1].parent:
        path.append(path[-1].parent)
    return path
