"""Separate a page's article from boilerplate using markup heuristics and a given site template."""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Collection, Iterable, Iterator
from itertools import compress

import numpy as np

from newsloom.llm.html_tree import BLOCK_TAGS, Element, parse_page

# Elements whose content is not rendered as text.
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)
# Tags, ARIA roles, and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie
    cookies footer header masthead menu modal nav navbar navigation newsletter notice pagination popup
    promo related replies share sidebar sponsor sponsored subscribe""".split()
)
# Words indicating that a class describes the page rather than the element itself, e.g. "has-sidebar".
_QUALIFIERS = frozenset("category has no tag with without".split())
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_LINK_LIST_PLAIN_CHARS = 20


class Page:
    """A parsed HTML page. Text is selected with boolean masks that have one entry per text fragment."""

    def __init__(self, html: str) -> None:
        self._pieces, self._elements = parse_page(html)
        self._lengths = np.array(
            [len(fragment.strip()) for fragment in self._pieces], np.int64
        )
        visible_mask = ~self._within(filter(_is_hidden, self._elements))
        headline_mask = self._within(self._tagged("h1")) & visible_mask
        self._content = visible_mask & ~self._within(
            self._furniture(visible_mask, headline_mask)
        )
        self._article = self._marked_article()
        # Restore the headline: it is often in the article's own header, which counts as boilerplate.
        self._content |= headline_mask & self._article

    def subtrees(self) -> list[tuple[int, bool]]:
        """Return each element's subtree digest and whether any of its text is in the marked-up article."""
        digests = (element.digest for element in self._elements)
        return list(zip(digests, (self._chars(self._article) > 0).tolist()))

    def passages(self) -> list[tuple[tuple[int, bool], bool, int, int]]:
        """Return the `subtrees` that still contain text after markup-based boilerplate removal.

        Each entry is (subtree, is_standalone, start, stop), with character offsets into the remaining text.
        """
        candidate_mask = (
            self._content & self._article if self._article.any() else self._content
        )
        offsets = self._running(candidate_mask)
        return [
            (subtree, is_standalone, offsets[element.start], offsets[element.stop])
            for element, subtree, is_standalone in zip(
                self._elements, self.subtrees(), self._stand_alone()
            )
            if offsets[element.start] < offsets[element.stop]
        ]

    def main_text(
        self,
        template: Collection[tuple[int, bool]],
        blocks: Collection[tuple[int, bool]] = (),
    ) -> str:
        """Return the article text, excluding subtrees in `template` and standalone subtrees in `blocks`."""
        subtrees = self.subtrees() if template or blocks else []
        template_mask = self._within(
            compress(self._elements, (subtree in template for subtree in subtrees))
        )
        if blocks:
            block_matches = (
                is_standalone and subtree in blocks
                for subtree, is_standalone in zip(subtrees, self._stand_alone())
            )
            template_mask |= self._within(compress(self._elements, block_matches))
        if self._article.any():
            article_mask = self._content & self._article
            keep_mask = article_mask & ~template_mask
            # An article that is over 75% recurring text is a republished near-duplicate, not a template.
            if 4 * self._lengths[keep_mask].sum() < self._lengths[article_mask].sum():
                keep_mask = article_mask
        else:
            keep_mask = self._content & ~template_mask
            keep_mask &= ~self._within(self._link_lists(keep_mask))
        return " ".join(
            "".join(compress(self._pieces, keep_mask | (self._lengths == 0))).split()
        )

    def _stand_alone(self) -> Iterator[bool]:
        """Yield whether each element spans whole text blocks, unlike an inline link or bold word."""
        blocks = (element for element in self._elements if element.tag in BLOCK_TAGS)
        boundaries = sorted(
            {0, len(self._pieces)}.union(
                *((block.start, block.stop) for block in blocks)
            )
        )
        offsets = self._running(self._content)
        for element in self._elements:
            block_start = boundaries[bisect_right(boundaries, element.start) - 1]
            block_stop = boundaries[bisect_left(boundaries, element.stop)]
            yield offsets[block_start] == offsets[element.start] and offsets[
                block_stop
            ] == offsets[element.stop]

    def _furniture(
        self, visible_mask: np.ndarray, headline_mask: np.ndarray
    ) -> Iterator[Element]:
        """Yield boilerplate elements, skipping content wrappers other than `header`.

        A wrapper contains either all of `main`, or a headline and most of the visible text.
        """
        main_mask = self._within(filter(_is_main, self._elements))
        contains_main = self._chars(main_mask) >= max(self._lengths[main_mask].sum(), 1)
        contains_most_text = (
            2 * self._chars(visible_mask & ~headline_mask)
            > self._lengths[visible_mask].sum()
        )
        wrapper_flags = contains_main | contains_most_text & (
            self._chars(headline_mask) > 0
        )
        for element, is_wrapper in zip(self._elements, wrapper_flags):
            if _is_boilerplate(element) and (element.tag == "header" or not is_wrapper):
                yield element

    def _marked_article(self) -> np.ndarray:
        """Return the mask for `article` elements, falling back to `main` if they have no content."""
        for predicate in (_is_article, _is_main):
            mask = self._within(filter(predicate, self._elements))
            if self._lengths[mask & self._content].any():
                return mask
        return self._within([])

    def _link_lists(self, keep_mask: np.ndarray) -> Iterator[Element]:
        """Return block elements that are almost entirely link text. Links in h1 or h2 count as plain text."""
        link_mask = self._within(self._tagged("a")) & ~self._within(
            self._tagged("h1", "h2")
        )
        link_chars = self._chars(keep_mask & link_mask)
        plain_chars = self._chars(keep_mask & ~link_mask)
        candidates = compress(
            self._elements,
            plain_chars < np.minimum(link_chars / 3, _LINK_LIST_PLAIN_CHARS),
        )
        return (element for element in candidates if element.tag in BLOCK_TAGS)

    def _tagged(self, *tags: str) -> Iterator[Element]:
        return (element for element in self._elements if element.tag in tags)

    def _within(self, elements: Iterable[Element]) -> np.ndarray:
        depth_deltas = np.zeros(len(self._pieces) + 1, np.int64)
        for element in elements:
            depth_deltas[element.start] += 1
            depth_deltas[element.stop] -= 1
        return depth_deltas[:-1].cumsum() > 0

    def _chars(self, mask: np.ndarray) -> np.ndarray:
        """Count the characters selected by `mask` in each element."""
        offsets = self._running(mask)
        return np.array(
            [
                offsets[element.stop] - offsets[element.start]
                for element in self._elements
            ],
            np.int64,
        )

    def _running(self, mask: np.ndarray) -> list[int]:
        """Return prefix sums of the selected character count per fragment, from 0 through the total."""
        return [0, *(self._lengths * mask).cumsum().tolist()]


def _is_hidden(element: Element) -> bool:
    if element.tag in _NON_TEXT_TAGS or "hidden" in element.attributes:
        return True
    style = element.attributes.get("style")
    return bool(
        style and element.tag not in ("html", "body") and _HIDDEN_STYLE.search(style)
    )


def _is_boilerplate(element: Element) -> bool:
    attributes = element.attributes
    if element.tag in _BOILERPLATE_TAGS or attributes.get("role") in _BOILERPLATE_ROLES:
        return True
    if not attributes or element.tag in ("html", "body", "main", "h1"):
        return False
    names = f"{attributes.get('class') or ''} {attributes.get('id') or ''}".split()
    word_sets = ({word.lower() for word in _NAME_WORD.findall(name)} for name in names)
    return any(
        words & _BOILERPLATE_WORDS and not words & _QUALIFIERS for words in word_sets
    )


def _is_article(element: Element) -> bool:
    return element.tag == "article" or element.attributes.get("role") == "article"


def _is_main(element: Element) -> bool:
    return element.tag == "main" or element.attributes.get("role") == "main"
