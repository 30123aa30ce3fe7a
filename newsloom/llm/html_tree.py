"""Parse HTML into a flat list of text fragments, with elements as hashed index ranges over that list."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape
from itertools import islice

from xxhash import xxh3_64_intdigest

# HTML elements that have no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Block-level HTML elements, which implicitly close an open paragraph.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre
    section summary table tbody td tfoot th thead tr ul""".split()
)
# Start tag -> (sibling tags it implicitly closes, container tags that limit the scope of the rule).
_IMPLICIT_CLOSE_RULES = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}
# Matches comments, raw-text elements (skipped), tags and declarations. End of input terminates any of them.
_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
    | (script|style|textarea|title)[\s/>].*?(?:</\1\s*>|\Z)
    | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?
    | [!?/][^>]*+>? )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass
class Element:
    """An HTML element spanning the text fragments from `start` (inclusive) to `stop` (exclusive).

    `digest` is a hash of the subtree's tags and text, or None if the subtree has no text. Attributes
    are excluded because templates use them for per-page values such as active-link markers and tokens.
    """

    tag: str
    attributes: dict[str, str]
    start: int
    stop: int = 0
    digest: int | None = None


def parse_page(html: str) -> tuple[list[str], list[Element]]:
    """Parse `html` into text fragments and the elements that contain text.

    A space is inserted at every block boundary. Elements are returned in document order, parents
    before children. Character references are decoded, missing end tags are inferred, and unmatched
    end tags are ignored.
    """
    builder = _TreeBuilder()
    parts = iter(
        _MARKUP.split(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", html))
    )
    for text in parts:
        if text:
            builder.add_text(unescape(text))
        match tuple(islice(parts, _MARKUP.groups)):
            case (None, "/", tag, _):
                builder.end(tag.lower())
            case (None, "", tag, attributes):
                builder.start(tag.lower(), attributes)
    builder.close_from(0)
    return builder.pieces, [
        element for element in builder.elements if element.digest is not None
    ]


class _TreeBuilder:
    def __init__(self) -> None:
        self.pieces: list[str] = []
        self.elements: list[Element] = []
        self._open: list[tuple[Element, list[str]]] = []
        self._depths: defaultdict[str, list[int]] = defaultdict(list)
        self._push("#page", {})

    def start(self, tag: str, attributes: str) -> None:
        if tag in _IMPLICIT_CLOSE_RULES:
            sibling_depth, container_depth = (
                max(map(self._depth, tags)) for tags in _IMPLICIT_CLOSE_RULES[tag]
            )
            if sibling_depth > container_depth:
                self.close_from(sibling_depth)
        if tag in BLOCK_TAGS:
            self.end("p")
        elif tag == "br":
            self.pieces.append(" ")
        if tag not in _VOID_TAGS and not f" {attributes}".endswith((" /", '"/', "'/")):
            attribute_pairs = _ATTRIBUTE.findall(attributes)
            self._push(
                tag,
                {name.lower(): value.strip("\"'") for name, value in attribute_pairs},
            )

    def end(self, tag: str) -> None:
        if depth := self._depth(tag):
            self.close_from(depth)
        if tag in BLOCK_TAGS or tag == "br":
            self.pieces.append(" ")

    def add_text(self, text: str) -> None:
        self.pieces.append(text)
        if trimmed := text.strip():
            self._open[-1][1].append(trimmed)

    def _depth(self, tag: str) -> int:
        """Return the depth of the innermost open `tag` element, or 0 if there is none."""
        depths = self._depths.get(tag)
        return depths[-1] if depths else 0

    def _push(self, tag: str, attributes: dict[str, str]) -> None:
        element = Element(tag, attributes, len(self.pieces))
        self.elements.append(element)
        self._depths[tag].append(len(self._open))
        self._open.append((element, []))

    def close_from(self, depth: int) -> None:
        """Close all open elements at `depth` or deeper, adding each digest to its parent's hash input."""
        while len(self._open) > depth:
            element, contents = self._open.pop()
            self._depths[element.tag].pop()
            element.stop = len(self.pieces)
            if contents:
                element.digest = (
                    xxh3_64_intdigest("\n".join([element.tag, *contents]).encode()) >> 1
                )
                if self._open:
                    self._open[-1][1].append(f"\t{element.digest}")
