"""Extract a page's article text and remove boilerplate, given its site's repeated subtrees."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Set

from askonce.llm.html_tree import BLOCKS, HEADINGS, Element, iter_text_blocks

# Tags that never render prose, and tags that HTML defines as outside the main content.
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist dialog label object option select svg template video".split()
)
_LAYOUT_TAGS = frozenset("aside footer menu nav".split())

# Class, id and role keywords that commonly indicate boilerplate, headers, comments or articles.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert breadcrumb breadcrumbs"
    " complementary consent contentinfo cookie cookies copyright dialog foot footer gdpr login menu"
    " modal nav navbar navigation newsletter notice pager pagination popup promo recommended"
    " related search share sharing side sidebar signup social sponsor sponsored subscribe toolbar"
    " widget".split()
)
_HEADER_WORDS = frozenset("banner header masthead topbar".split())
_COMMENT_WORDS = frozenset(
    "comment commentlist comments disqus replies reply respond".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())

# Block tags that contain prose, as opposed to layout containers.
_PROSE_TAGS = HEADINGS | frozenset("blockquote dd dl dt figure li ol p pre ul".split())

# Minimum paragraph length and maximum byline length, in characters.
_MIN_PARAGRAPH = 20
_MAX_BYLINE = 80
_DATE_OR_TIME = re.compile(r"\b(?:(?:19|20)\d\d|\d\d?[:./-]\d\d|ago)\b")

_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
# Modifier classes such as "has-sidebar" or "tag-social" describe content, not the element's role.
_MODIFIER_CLASS = re.compile(r"(?<![a-z])(?:category|has|no|tag|with)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+(?:\d+[a-z]\w*)?|[A-Z]+|\d\w*")


def extract_article_text(
    elements: list[Element],
    recurring: Set[int] = frozenset(),
    site_wide: Set[int] = frozenset(),
) -> str:
    """Return the article's text blocks in document order, separated by blank lines.

    Blocks with a ``site_wide`` digest are removed everywhere. Blocks that are only ``recurring``
    may be phrases common to many articles, so they are removed unless they are part of the prose.
    """
    page = _Page(elements)
    repeated = [
        node for node in elements[1:] if node.digest in recurring and node.tag in BLOCKS
    ]
    outside_article = {node for node in repeated if node not in page.in_article}
    template = {node for node in repeated if node.digest in site_wide}
    page.skip(
        template | {node for node in outside_article if node.tag not in _PROSE_TAGS}
    )

    headline = _find_headline(page)
    headline_path = set(_iter_self_and_ancestors(headline))
    # A container that starts with a template heading holds comments, teasers or similar content.
    headings = [
        node for node in template | outside_article if node.tag in HEADINGS and headline
    ]
    containers = {
        node.parent for node in headings if _non_blank_children(node.parent)[0] is node
    }
    boilerplate = {node for node in page.shown if _is_boilerplate(page, node)}
    page.skip((containers | boilerplate) - headline_path)
    if posts := _find_comments_and_teasers(page, headline) - headline_path:
        page.skip(posts)
    root, excluded = _find_article(page, headline)
    return "\n\n".join(iter_text_blocks(root, page.skipped | excluded))


class _Page:
    """A parsed page that tracks skipped elements and the text lengths of the remaining ones.

    Attributes:
        parts: Each element's tag, or its ARIA role if that is ``article`` or ``main``.
        names: The words in each element's class, id and role.
        plain: The non-link character count of each subtree. ``linked`` counts the link text.
    """

    def __init__(self, elements: list[Element]):
        self.root, self.shown = elements[0], elements
        self.skipped = {
            element for element in elements if element.tag in _NON_CONTENT_TAGS
        }
        self.names: dict[Element, set[str]] = {}
        self.parts = {element: element.tag for element in elements}
        self.in_article: set[Element] = set()
        for element in elements[1:]:
            if element.attributes:
                self._read_attributes(element)
            if self.parts[element] == "article" or element.parent in self.in_article:
                self.in_article.add(element)

    def skip(self, elements: Set[Element]) -> None:
        """Exclude the given elements and their descendants, then recompute text and link counts."""
        self.skipped |= elements
        for element in self.shown:
            if element.parent in self.skipped:
                self.skipped.add(element)
        self.shown = [element for element in self.shown if element not in self.skipped]
        self.plain, self.linked, self.links = Counter(), Counter(), Counter()
        for element in reversed(self.shown):
            self.plain[element] += _direct_text_length(element)
            if element.tag == "a" and "href" in element.attributes.lower():
                self.linked[element] += self.plain.pop(element)
                self.links[element] += 1
            for counter in (self.plain, self.linked, self.links):
                if element in counter:
                    counter[element.parent] += counter[element]

    def marked(self, *roles: str) -> list[Element]:
        """Return the visible elements whose tag or overriding ARIA role is in ``roles``."""
        return [element for element in self.shown if self.parts[element] in roles]

    def text(self, element: Element) -> str:
        """Return an element's visible text as a single line."""
        return " ".join(iter_text_blocks(element, self.skipped))

    def paragraphs(self, element: Element) -> list[Element]:
        """Return the children of an element that are prose blocks."""
        return list(filter(self.is_paragraph, element.children))

    def is_paragraph(self, child: Element | str) -> bool:
        """Return whether a node is a prose block."""
        if isinstance(child, str) or child.tag in HEADINGS or child.tag not in BLOCKS:
            return False
        has_enough_text = self.plain[child] >= max(_MIN_PARAGRAPH, self.linked[child])
        return has_enough_text and (child.tag in _PROSE_TAGS or _is_leaf(child))

    def _read_attributes(self, element: Element) -> None:
        matches = _ATTRIBUTE.findall(element.attributes)
        attrs = {name.lower(): "".join(value) for name, *value in matches}
        is_hidden = "hidden" in attrs or attrs.get("aria-hidden") == "true"
        if is_hidden or _HIDDEN_STYLE.search(attrs.get("style", "")):
            if element.tag not in ("html", "body"):
                self.skipped.add(element)
        if attrs.get("role") in ("article", "main"):
            self.parts[element] = attrs["role"]
        # Ignore a heading's id, which usually repeats the heading text.
        keys = ("class", "role") if element.tag in HEADINGS else ("class", "id", "role")
        if names := " ".join(attrs[key] for key in keys if key in attrs):
            words = _NAME_WORD.findall(_MODIFIER_CLASS.sub("", names))
            if element.parent.tag not in ("code", "pre"):
                self.names[element] = {word.lower() for word in words}


def _find_headline(page: _Page) -> Element | None:
    """Return the heading matching the page title, or the first ``h1`` outside the site layout."""
    title = " ".join(page.root.attributes.split())
    candidates = []
    for heading in page.marked("h1", "h2", "h3"):
        text = page.text(heading)
        is_title = text in title and 3 * len(text) > len(title)
        if text and (is_title or heading.tag == "h1"):
            in_layout = any(
                _is_site_layout(page, node)
                for node in _iter_self_and_ancestors(heading)
            )
            if not in_layout or is_title and not page.linked[heading]:
                candidates.append(
                    (not in_layout, is_title * len(text), -heading.number, heading)
                )
    return max(candidates)[-1] if candidates else None


def _is_site_layout(page: _Page, element: Element) -> bool:
    """Return whether an element is a site header, footer or sidebar, by tag or header keyword."""
    names = page.names.get(element, frozenset())
    if (
        element.tag == "header"
        or names & _HEADER_WORDS
        and element.tag not in ("html", "body")
    ):
        is_content_header = (
            element in page.in_article or page.parts[element.parent] == "main"
        )
        return not (is_content_header or names & _ARTICLE_WORDS)
    return element.tag in _LAYOUT_TAGS


def _is_boilerplate(page: _Page, element: Element) -> bool:
    """Return whether an element is boilerplate, based on its tag, keywords and link density."""
    names = page.names.get(element, frozenset())
    tag = element.tag
    if page.parts[element] in ("html", "body", "main"):
        return False
    if names & _COMMENT_WORDS or _is_site_layout(page, element):
        return True
    if tag == "form" or names & _BOILERPLATE_WORDS:
        if 2 * page.plain[element] <= page.plain[page.root]:
            return True
        landmarks = page.marked("article", "main")
        wraps_landmark = landmarks and element in _iter_self_and_ancestors(landmarks[0])
        return not wraps_landmark and len(page.paragraphs(element)) < 3
    if page.linked[element] <= 3 * page.plain[element] or page.paragraphs(element):
        return False
    return (
        tag in ("div", "section")
        or tag in BLOCKS
        and tag != "p"
        and page.links[element] > 2
    )


def _find_comments_and_teasers(page: _Page, headline: Element | None) -> set[Element]:
    """Find unlabeled comments and teasers, and parent elements that contain little else.

    These are containers after the first paragraph that start with a byline. The byline must include
    a date, unless the container has siblings with the same tag and class.
    """
    start = headline.number if headline else 0
    remaining = (node for node in page.shown if node.number > start)
    next(filter(page.is_paragraph, remaining), None)
    bylines = {
        node: byline for node in remaining if (byline := _find_byline(page, node))
    }
    signature_counts = Counter(
        (node.parent, _element_signature(page, node)) for node in bylines
    )
    posts_by_parent = defaultdict(set)
    for node, byline in bylines.items():
        if (
            _DATE_OR_TIME.search(byline)
            or node.tag != "li"
            and signature_counts[node.parent, _element_signature(page, node)] > 1
        ):
            posts_by_parent[node.parent].add(node)

    excluded = set()
    for parent, posts in posts_by_parent.items():
        other_chars = page.plain[parent] - sum(page.plain[node] for node in posts)
        excluded |= (
            posts if other_chars > _MAX_BYLINE or page.paragraphs(parent) else {parent}
        )
    return excluded


def _find_byline(page: _Page, container: Element) -> str | None:
    """Return a multi-block container's first line if it is short and not a heading or sentence."""
    if container.tag not in ("article", "div", "li", "section") or _is_leaf(container):
        return None
    first, *rest = _non_blank_children(container)
    if (
        not rest
        or isinstance(first, Element)
        and first.tag in HEADINGS
        and not page.linked[first]
    ):
        return None
    lines = iter_text_blocks(container, page.skipped)
    line, has_more = next(lines, ""), any(lines)
    return (
        line
        if has_more and len(line) <= _MAX_BYLINE and line[-1] not in ".!?"
        else None
    )


def _find_article(
    page: _Page, headline: Element | None
) -> tuple[Element, set[Element]]:
    """Return the article's root element and its descendants that precede or follow the article."""
    scope = max(page.marked("main"), key=page.plain.__getitem__, default=page.root)
    enclosing = [
        node
        for node in _iter_self_and_ancestors(headline)
        if page.parts[node] == "article"
    ]
    if enclosing and page.plain[enclosing[0]] > page.plain[headline]:
        return enclosing[0], set()
    largest = max(page.marked("article"), key=page.plain.__getitem__, default=None)
    use_largest = largest and 2 * page.plain[largest] > page.plain[scope]
    body = largest if use_largest else _find_body(page, scope, headline)
    parts = {body} if use_largest else _find_body_parts(page, body)

    root = body if len(parts) == 1 else body.parent
    if headline:
        headline_path = set(_iter_self_and_ancestors(headline))
        root = next(
            node for node in _iter_self_and_ancestors(root) if node in headline_path
        )
    elif any(
        node.tag in HEADINGS
        for node in _get_siblings(root)
        if node.number < root.number
    ):
        root = root.parent
    first = min(node.number for node in [*parts, headline or root])
    path = {
        node for part in [*parts, headline] for node in _iter_self_and_ancestors(part)
    }
    paragraphs = [child for part in parts for child in page.paragraphs(part)]
    last = max(node.number for node in [*parts, *paragraphs])
    return root, {
        node
        for node in page.shown
        if node.parent in path
        and node not in path
        and not (use_largest and node.parent is body)
        if node.number < first
        or node.number > last
        and not _is_continuation(page, node, parts)
    }


def _find_body(page: _Page, scope: Element, headline: Element | None) -> Element:
    """Return the first prose-heavy container after the headline, or the one with the most prose."""
    text_lengths, in_scope = Counter(), {scope}
    for element in page.shown:
        if element is scope or element.parent in in_scope:
            in_scope.add(element)
            if element is scope or not (
                element.tag in _PROSE_TAGS or _is_leaf(element)
            ):
                if direct_length := _direct_text_length(element):
                    text_lengths[element] += direct_length
            elif element.tag not in HEADINGS and (
                not headline or element.number > headline.number
            ):
                text_lengths[element.parent] += page.plain[element]
    min_length = max(text_lengths.values(), default=0) / (4 if headline else 1)
    return next(
        (node for node, length in text_lengths.items() if length >= min_length), scope
    )


def _find_body_parts(page: _Page, body: Element) -> set[Element]:
    """Return the body and any siblings with the same tag and class that contain paragraphs."""
    siblings = [
        node
        for node in _get_siblings(body)
        if _element_signature(page, node) == _element_signature(page, body)
    ]
    return {body, *filter(page.paragraphs, siblings)}


def _is_continuation(page: _Page, element: Element, parts: Set[Element]) -> bool:
    """Return whether an element after the body's last paragraph is more text or another section."""
    if element.parent in parts and (
        element.tag in _PROSE_TAGS | {"table"} or _is_leaf(element)
    ):
        return True
    first = next(iter(_non_blank_children(element)), None)
    has_heading = (
        isinstance(first, Element)
        and first.tag in HEADINGS
        and first not in page.skipped
    )
    return element.tag in _PROSE_TAGS or has_heading and bool(page.paragraphs(element))


def _element_signature(page: _Page, element: Element) -> tuple[str, ...]:
    """Return an element's tag and class, used to match a template's repeated containers."""
    matches = _ATTRIBUTE.findall(element.attributes) if element in page.names else []
    return element.tag, *[
        "".join(value) for name, *value in matches if name.lower() == "class"
    ]


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _get_siblings(element: Element) -> list[Element]:
    children = element.parent.children if element.parent else []
    return [
        child
        for child in children
        if isinstance(child, Element) and child is not element
    ]


def _non_blank_children(element: Element) -> list[Element | str]:
    return [
        child
        for child in element.children
        if not isinstance(child, str) or child.strip()
    ]


def _direct_text_length(element: Element) -> int:
    return sum(
        len(child.strip()) for child in element.children if isinstance(child, str)
    )


def _is_leaf(element: Element) -> bool:
    """Return whether an element contains at most one text block."""
    tags = [child.tag for child in element.children if isinstance(child, Element)]
    return BLOCKS.isdisjoint(tags) and tags.count("br") < 2
