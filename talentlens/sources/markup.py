"""A lenient HTML parser for use inside Spark tasks.

Spark's XPath functions reject the unclosed tags found in real pages, so this step uses the standard
library's tokenizer. Comments and the contents of scripts and styles are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML void elements, which have no content and no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)


@dataclass
class Element:
    """An HTML element whose content spans the page's nodes from ``start`` to ``end``, exclusive."""

    tag: str
    attributes: dict[str, str | None]
    start: int
    end: int | None = None


@dataclass(frozen=True)
class Selector:
    """Matches elements by tag, attribute value or CSS class."""

    tag: str | None = None
    attribute: str | None = None
    value: str | None = None

    def matches(self, element: Element) -> bool:
        """Return whether the element matches this selector."""
        if self.tag not in (None, element.tag):
            return False
        attribute_value = element.attributes.get(self.attribute)
        if self.attribute == "class":
            return self.value in (attribute_value or "").split()
        return attribute_value == self.value


class Page(HTMLParser):
    """An HTML page parsed into a flat list of elements and text nodes, in document order.

    An end tag closes its element and any unclosed descendants. Unmatched end tags are ignored.
    """

    def __init__(self, html: str) -> None:
        super().__init__()
        self._nodes: list[Element | str] = []
        self._open: list[Element] = []
        self._open_tags: Counter[str] = Counter()
        self._text: list[str] = []
        # Some Python versions raise on a malformed marked section; browsers skip it as a comment.
        self.parse_marked_section = self.parse_bogus_comment
        self.feed(html)
        self.close()
        self._end_text()

    def _end_text(self, _markup: str = "") -> None:
        if text := "".join(self._text).strip():
            self._nodes.append(text)
        self._text.clear()

    handle_comment = handle_decl = handle_pi = unknown_decl = _end_text

    def handle_data(self, data: str) -> None:
        if not (self._open_tags["script"] or self._open_tags["style"]):
            self._text.append(data)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._end_text()
        element = Element(tag, dict(attrs), start=len(self._nodes) + 1)
        self._nodes.append(element)
        if tag in _VOID_TAGS:
            element.end = element.start
        else:
            self._open.append(element)
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._end_text()
        while self._open_tags[tag]:
            element = self._open.pop()
            element.end = len(self._nodes)
            self._open_tags[element.tag] -= 1
            if element.tag == tag:
                break

    def _select(
        self, selector: Selector, start: int, end: int | None
    ) -> Iterator[Element]:
        for index in range(start, len(self._nodes) if end is None else end):
            node = self._nodes[index]
            if not isinstance(node, str) and selector.matches(node):
                yield node

    def all(
        self, selector: Selector, parent: Element | None = None
    ) -> Iterator[Element]:
        """Iterate over the matching elements in the page, or within ``parent`` if given."""
        return self._select(
            selector, *((parent.start, parent.end) if parent else (0, None))
        )

    def first(
        self, selector: Selector, parent: Element | None = None
    ) -> Element | None:
        """Return the first matching element in the page, or within ``parent`` if given."""
        return next(self.all(selector, parent), None)

    def following(self, selector: Selector, after: Element | None) -> Element | None:
        """Return the next matching element anywhere after the given element's start tag."""
        return next(self._select(selector, after.start, None), None) if after else None

    def text(self, element: Element | None, separator: str = "") -> str | None:
        """Join an element's stripped text nodes, or return None if the element is missing."""
        if element is None:
            return None
        nodes = self._nodes[element.start : element.end]
        return separator.join(node for node in nodes if isinstance(node, str))
