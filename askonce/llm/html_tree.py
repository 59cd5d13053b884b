"""A lenient, non-recursive HTML parser that hashes every element's subtree and never raises."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import xxhash

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Block-level tags start a new text block; all other tags are treated as inline.
BLOCKS = HEADINGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section"
    " summary table tbody td tfoot th thead tr ul".split()
)

# Void elements have no content. Raw text content is neither parsed as markup nor shown as text.
_VOID_TAGS = frozenset(
    "area base br col embed head hr img input link meta param source track wbr".split()
)
_RAW_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.I)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}

# Start tags that implicitly close an element, mapped to (tags to close, tags that stop the search).
_CELLS, _TERMS = {"td", "th"}, {"dd", "dt"}
_IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "tr": ({"tr"}, {"table"}),
    **dict.fromkeys(_TERMS, (_TERMS, {"dl"})),
    **dict.fromkeys(_CELLS, (_CELLS, {"tr", "table"})),
}

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <[!?][^>]*+>?
      | <(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?""",
    re.S | re.X,
)


@dataclass(slots=True, eq=False)
class Element:
    """A tag with its raw attributes and position. ``digest`` hashes its subtree's tags and text."""

    tag: str
    attributes: str
    parent: "Element | None"
    number: int
    children: "list[Element | str]" = field(default_factory=list)
    digest: int = 0


def parse_html(html: str) -> list[Element]:
    """Parse HTML into a list of elements in document order, decoding HTML entities.

    The first element is a synthetic root whose ``attributes`` field stores the page title.
    """
    builder, position = _TreeBuilder(), 0
    while True:
        markup = _MARKUP.search(html, position)
        if text := html[position : markup.start() if markup else None]:
            builder.current.children.append(_decode_entities(text))
        if not markup:
            break
        position = markup.end()
        is_end_tag, tag, attributes = markup.groups("")
        tag = tag.lower()
        if is_end_tag:
            builder.end(tag)
        elif tag in _RAW_END:
            if not attributes.endswith("/"):
                end = _RAW_END[tag].search(html, position)
                if tag == "title" and not builder.elements[0].attributes:
                    builder.elements[0].attributes = _decode_entities(
                        html[position : end.start()]
                    )
                position = end.end()
        elif tag:
            builder.start(tag, attributes)

    for element in reversed(builder.elements):
        parts = [
            " ".join(child.split()) if isinstance(child, str) else f"<{child.digest}>"
            for child in element.children
        ]
        element.digest = (
            xxhash.xxh3_64_intdigest(f"{element.tag} {''.join(parts)}".encode()) >> 1
        )
    return builder.elements


def iter_text_blocks(root: Element, skipped: set[Element]) -> Iterator[str]:
    """Yield the non-empty text blocks under ``root``, with whitespace collapsed to single spaces.

    A single ``<br>`` becomes a space, and two consecutive ones end the block.
    """
    stack: list[Element | str | None] = [None, root]
    parts, after_break = [], False
    while stack:
        node = stack.pop()
        if isinstance(node, str):
            parts.append(node)
            after_break = after_break and node.isspace()
        elif node is None:
            if block := " ".join("".join(parts).split()):
                yield block
            parts = []
        elif node.tag == "br":
            stack.append(None if after_break else " ")
            after_break = True
        else:
            children = [] if node in skipped else node.children[::-1]
            stack += [None, *children, None] if node.tag in BLOCKS else children


def _decode_entities(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # int() rejects numeric references with thousands of digits. Treat them as invalid.
        return unescape(re.sub(r"&#\d{100,};?", "\ufffd", text))


class _TreeBuilder:
    """Builds the element tree, tracking a stack of open blocks and their inline elements."""

    def __init__(self) -> None:
        self.current = Element("html", "", None, 0)
        self.elements = [self.current]
        self._blocks = [self.current]
        self._open: Counter[tuple[str, int]] = Counter()

    def start(self, tag: str, attributes: str) -> None:
        innermost = self._blocks[-1].tag
        if tag == "a":
            self.end("a")
        elif tag in BLOCKS and (
            innermost == "p" or innermost in HEADINGS and tag != "div"
        ):
            self.end(innermost)
        if tag in _IMPLIED_ENDS:
            tags_to_close, boundary_tags = _IMPLIED_ENDS[tag]
            for block in reversed(self._blocks):
                if block.tag in tags_to_close:
                    self.end(block.tag)
                if block.tag in tags_to_close or block.tag in boundary_tags:
                    break
        element = Element(tag, attributes, self.current, len(self.elements))
        self.current.children.append(element)
        self.elements.append(element)
        if (
            tag in _VOID_TAGS
            or tag not in BLOCKS
            and tag != "a"
            and attributes.endswith("/")
        ):
            return
        self._open[self._scope(tag)] += 1
        self.current = element
        if tag in BLOCKS:
            self._blocks.append(element)

    def end(self, tag: str) -> None:
        if tag in HEADINGS and self._blocks[-1].tag in HEADINGS:
            tag = self._blocks[-1].tag
        if tag in ("body", "html") or not self._open.get(self._scope(tag)):
            return
        while True:
            closed, self.current = self.current, self.current.parent
            self._open[self._scope(closed.tag)] -= 1
            if closed.tag in BLOCKS:
                self._blocks.pop()
            if closed.tag == tag:
                return

    def _scope(self, tag: str) -> tuple[str, int]:
        """Return a tag's scope key. Inline elements can only be closed within their own block."""
        return tag, 0 if tag in BLOCKS else len(self._blocks)
