"""Extract news cards from HTML pages.

Regular expressions cannot handle nested elements, so each page is parsed with the standard
library's HTML parser in an Arrow UDF.
"""

import re
import sys
from collections import Counter
from collections.abc import Iterator
from contextlib import suppress
from html.parser import HTMLParser
from xml.etree.ElementTree import Element, TreeBuilder

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CARD_CLASS = "news-card"
_CARD_FIELDS = ("title", "content", "card_time", "card_date")

# HTML elements that have no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_CLASS_NAME = re.compile(r"[^ \t\n\f\r]+")


def page_cards(html: Column) -> Column:
    """Extract a page's cards in document order as an array of (title, content, card_time, card_date)."""
    fields = ", ".join(f"{name} string" for name in _CARD_FIELDS)
    parse_udf = arrow_udf(_extract_cards_batch, f"array<struct<{fields}>>")
    return parse_udf(html)


def _extract_cards_batch(pages: pa.Array) -> pa.Array:
    card_type = pa.struct([(name, pa.string()) for name in _CARD_FIELDS])
    return pa.array(
        [_parse_cards(page.as_py() or "") for page in pages], pa.list_(card_type)
    )


def _parse_cards(html: str) -> list[tuple[str | None, ...]]:
    return [
        (
            _extract_field(card, "news-card-title", tag="a"),
            _extract_field(card, "news-card-content", tag="div"),
            _extract_field(card, "time"),
            _extract_field(card, "date"),
        )
        for card in _find_by_class(_PageParser().parse(html), _CARD_CLASS)
    ]


def _extract_field(
    card: Element, class_name: str, tag: str | None = None
) -> str | None:
    """Return the text of the first element with `class_name`, or of its first `tag` descendant if given."""
    element = next(_find_by_class(card, class_name), None)
    if element is not None and tag is not None:
        element = next((node for child in element for node in child.iter(tag)), None)
    return None if element is None else "".join(element.itertext())


def _find_by_class(root: Element, class_name: str) -> Iterator[Element]:
    return (
        node for child in root for node in child.iter() if class_name in node.attrib
    )


class _PageParser(HTMLParser):
    """Builds an element tree, storing each element's CSS classes as its attribute names."""

    def __init__(self) -> None:
        super().__init__()
        self._tree = TreeBuilder()
        self._open: list[str] = []
        self._open_counts: Counter[str] = Counter()

    def parse(self, html: str) -> Element:
        root = self._tree.start("page", {})
        # Some malformed declarations fail an assertion in the parser; keep what was parsed so far.
        with suppress(AssertionError, ValueError):
            self.feed(html)
            self.close()
        for tag in [*reversed(self._open), "page"]:
            self._tree.end(tag)
        return root

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        classes = next((value for name, value in attrs if name == "class"), None)
        self._tree.start(tag, dict.fromkeys(_CLASS_NAME.findall(classes or ""), ""))
        if tag in _VOID_TAGS:
            self._tree.end(tag)
        else:
            self._open.append(tag)
            self._open_counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        """Close the innermost open `tag` and any unclosed elements nested in it."""
        closed_tag = None
        while self._open_counts[tag] and closed_tag != tag:
            closed_tag = self._open.pop()
            self._open_counts[closed_tag] -= 1
            self._tree.end(closed_tag)

    def handle_data(self, data: str) -> None:
        self._tree.data(data)
