"""Parse the visible text of an HTML page into text blocks, each linked to its node in the block element tree."""

import re
import zlib
from collections import defaultdict
from dataclasses import dataclass
from html import unescape
from itertools import accumulate
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Tag categories for text extraction: paragraphs, other block elements, void elements, and elements to skip.
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "p pre li dt dd blockquote figcaption caption address summary".split()
)
_BLOCK_TAGS = PARAGRAPH_TAGS | frozenset(
    """article aside center details dialog div dl fieldset figure footer form header hgroup main menu nav ol section
    table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr html head body".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript script select style svg template textarea title video".split()
)

# Open elements that each start tag implicitly closes, unless another block element is nested in between.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"tr", "td", "th"}

# Tags, ARIA roles and class/id keywords that mark an element as an aside (boilerplate outside the main content).
_ASIDE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_ASIDE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_ASIDE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment comments consent
    cookie cookies copyright disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter
    notice pager pagination popup promo recommended related replies reply respond responses share sharing sidebar
    signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)

# Words allowed next to an aside keyword. Any other word, as in ``related-work`` or ``comments-open``, prevents a match.
_LAYOUT_WORDS = frozenset(
    """area article articles bar block bottom box button buttons container entry form global inline inner item items
    left link links list main page panel post posts primary reader right section site slot stories thread top unit user
    wrap wrapper""".split()
)

# Ids inside articles and on headings are anchors derived from the text (e.g. ``cookies``), so all but these are ignored.
_COMMENT_ANCHORS = frozenset("comments disqus_thread respond responses".split())

# An element that starts with a matching heading is also an aside. Covers English, German, French and Spanish.
_ASIDE_HEADING_PATTERN = re.compile(
    r"[\W\d]*(?:(?:reader )?comments?|replies|leave a (?:comment|reply)|related(?: articles| posts| stories)?"
    r"|kommentare|commentaires|comentarios)[\W\d]*",
    re.IGNORECASE,
)

# A class such as ``has-sidebar`` or ``tag-cookies`` describes the page, not the element.
_DESCRIPTIVE_CLASS_PATTERN = re.compile(
    r"\S*\b(?:has|no|with|without|tag|category)[-_]\S*"
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Tokenize markup per the HTML standard into text, raw text elements, tags, comments and declarations.
# An unterminated token extends to the end of the page. The standard library's parser takes twice as long.
_TAG_BODY_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+"""
_HTML_TOKEN_PATTERN = re.compile(
    rf"""([^<]++|<(?![a-z!?/]))
    | <(script|style|textarea|title)(?![^\s/>]){_TAG_BODY_PATTERN}(?<!/)>((?:[^<]++|<(?!/\2[\s/>]))*+)
    | <(/?)([a-z][^\s/>]*+)({_TAG_BODY_PATTERN})>?
    | <!--(?:-?>|.*?(?:--!?>|\Z))
    | <[^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|(\S*)))?"""
)


@dataclass(eq=False)
class Element:
    """A block element containing the text blocks in the index range ``[first, stop)``.

    ``slot`` is a hash of its path from the root, so it is stable across pages that share a layout. ``marks`` holds
    the tags, roles and keywords that flag it as an aside, and ``is_aside`` is true if it or an ancestor has any.
    ``in_article`` is true if it is an ``article`` element or a descendant of one.
    """

    tag: str
    name: str
    parent: "Element | None"
    slot: int
    first: int
    stop: int = 0
    marks: frozenset[str] = frozenset()
    is_aside: bool = False
    in_article: bool = False
    unnamed_children: int = 0


class Block(NamedTuple):
    """Whitespace-normalized text between two block boundaries. ``link_share`` is the fraction of it inside links."""

    text: str
    element: Element
    link_share: float
    words: int


class Page(NamedTuple):
    """A parsed page. Both lists are in document order, and the first element is the root."""

    blocks: list[Block]
    elements: list[Element]
    title: str


def parse_page(html: str) -> Page:
    """Parse HTML, tolerating malformed markup. Unclosed elements end with their parent or at the end of the page."""
    parser = _BlockParser()
    # Replace overlong numeric character references, which browsers accept but Python's ``unescape`` raises on.
    parser.read(_OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", html))
    page = Page(parser.blocks, parser.elements, " ".join(parser.title.split()))
    _propagate_flags(page)
    return page


def to_outline(page: Page) -> tuple:
    """Serialize a page to built-in types, keeping block text only for headings."""
    indices = {element: index for index, element in enumerate(page.elements)}
    elements = [
        (
            indices.get(elem.parent),
            elem.tag,
            elem.name,
            elem.slot,
            elem.first,
            elem.stop,
            elem.marks,
            elem.is_aside,
        )
        for elem in page.elements
    ]
    blocks = [
        (text if elem.tag in HEADING_TAGS else "", indices[elem], *stats)
        for text, elem, *stats in page.blocks
    ]
    return blocks, elements, page.title


def from_outline(outline: tuple) -> Page:
    blocks, serialized_elements, title = outline
    elements = []
    for parent_index, tag, name, *rest in serialized_elements:
        parent = None if parent_index is None else elements[parent_index]
        elements.append(
            Element(
                tag,
                name,
                parent,
                *rest,
                tag == "article" or bool(parent and parent.in_article),
            )
        )
    return Page(
        [
            Block(text, elements[index], link_share, words)
            for text, index, link_share, words in blocks
        ],
        elements,
        title,
    )


def _match_aside_words(names: str) -> frozenset[str]:
    """Return the aside keywords from those classes or ids that consist solely of aside and layout words."""
    word_sets = [
        set(map(str.lower, _NAME_WORD_PATTERN.findall(name))) - _LAYOUT_WORDS
        for name in names.split()
    ]
    return frozenset().union(*filter(_ASIDE_WORDS.issuperset, word_sets))


def _propagate_flags(page: Page) -> None:
    """Propagate aside flags to descendants, ignoring wrappers around the main content such as a page-wide form."""
    for index, (text, element, *_) in enumerate(page.blocks):
        if (
            element.tag in HEADING_TAGS - {"h1"}
            and element.parent.first == index
            and _ASIDE_HEADING_PATTERN.fullmatch(text)
        ):
            element.parent.marks |= {"comments"}
    char_offsets = [0, *accumulate(len(block.text) for block in page.blocks)]
    descendant_tags: dict[Element, set[str]] = {}
    for element in reversed(page.elements[1:]):
        if element in descendant_tags or element.tag in ("main", "h1"):
            descendant_tags.setdefault(element.parent, set()).update(
                descendant_tags.get(element, ()), {element.tag} & {"main", "h1"}
            )
    for element in page.elements[1:]:
        if element.marks and element in descendant_tags:
            has_most_text = (
                2 * (char_offsets[element.stop] - char_offsets[element.first])
                > char_offsets[-1]
            )
            has_title = (
                "h1" in descendant_tags[element] and "header" not in element.marks
            )
            if "main" in descendant_tags[element] or (has_most_text and has_title):
                element.marks = frozenset()
        element.is_aside = bool(element.marks) or element.parent.is_aside


class _BlockParser:
    def __init__(self):
        self.blocks: list[Block] = []
        self.title = ""
        self.elements = [Element("body", "", None, 0, 0)]
        self._current = self.elements[0]
        # Stack of open tags: (tag, its element if it is a block, whether its content is skipped).
        self._open: list[tuple[str, Element | None, bool]] = []
        self._open_tags: dict[str, int] = defaultdict(int)
        self._unread = 0
        self._in_link = False
        self._parts: list[str] = []
        self._linked = 0

    def read(self, html: str) -> None:
        for (
            text,
            raw_tag,
            raw_text,
            slash,
            tag,
            attributes,
        ) in _HTML_TOKEN_PATTERN.findall(html):
            if text:
                self._add_text(unescape(text))
            elif tag:
                if not slash:
                    self._start_tag(tag.lower(), attributes)
                if slash or attributes.endswith("/"):
                    self._end_tag(tag.lower())
            elif raw_tag.lower() == "title":
                self.title += unescape(raw_text)
        while self._open:
            self._pop()
        self._end_block()
        self.elements[0].stop = len(self.blocks)

    def _start_tag(self, tag: str, raw_attributes: str) -> None:
        if tag in _VOID_TAGS:
            if tag == "br":
                self._add_text(" ")
            elif tag == "hr":
                self._end_block()
            return
        attributes, is_skipped = {}, tag in _SKIPPED_TAGS
        if raw_attributes:
            attributes = {
                name.lower(): "".join(value)
                for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
            }
            is_skipped = (
                is_skipped
                or "hidden" in attributes
                or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
            )
        if tag in _BLOCK_TAGS:
            self._close_implied(tag)
        # Ignore classes inside code, where syntax highlighters use names such as ``comment``.
        elif "class" in attributes and not (
            self._open_tags["pre"] or self._open_tags["code"]
        ):
            is_skipped |= bool(_match_aside_words(attributes["class"]) - {"header"})
        if tag == "a":
            self._in_link = "href" in attributes
        self._unread += is_skipped
        self._open.append(
            (
                tag,
                (
                    self._begin(tag, attributes)
                    if tag in _BLOCK_TAGS and not self._unread
                    else None
                ),
                is_skipped,
            )
        )
        self._open_tags[tag] += 1

    def _end_tag(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass
        elif tag in _BLOCK_TAGS:
            self._end_block()

    def _add_text(self, text: str) -> None:
        if not self._unread:
            self._parts.append(text)
            if self._in_link:
                self._linked += len(text.strip())

    def _close_implied(self, tag: str) -> None:
        tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
        while self._current.tag == "p" or self._current.tag in tags_to_close:
            self._pop()

    def _begin(self, tag: str, attributes: dict[str, str]) -> Element:
        self._end_block()
        parent = self._current
        name = ""
        marks = _ASIDE_TAGS & {tag}
        if attributes:
            element_id = attributes.get("id", "")
            if (
                parent.in_article or tag in HEADING_TAGS
            ) and element_id not in _COMMENT_ANCHORS:
                element_id = ""
            names = _DESCRIPTIVE_CLASS_PATTERN.sub(
                "", f"{attributes.get('class', '')} {element_id}"
            )
            name = "".join(_NAME_WORD_PATTERN.findall("".join(names.split()[:1])))
            role = attributes.get("role", "").lower()
            marks |= _match_aside_words(names) | _ASIDE_ROLES & {role}
            if tag in HEADING_TAGS or tag in ("tr", "th"):
                marks -= {"header"}
            if role in ("main", "article") and tag in ("div", "section"):
                tag = role
        path_segment = f"{tag}.{name}"
        if not name and tag in ("div", "section", "td"):
            parent.unnamed_children += 1
            path_segment += str(parent.unnamed_children)
        path_hash = zlib.crc32(path_segment.encode(), parent.slot)
        self._current = Element(
            tag, name, parent, path_hash, len(self.blocks), marks=marks
        )
        self._current.in_article = parent.in_article or tag == "article"
        self.elements.append(self._current)
        return self._current

    def _pop(self) -> str:
        tag, element, is_skipped = self._open.pop()
        self._open_tags[tag] -= 1
        self._unread -= is_skipped
        self._in_link &= tag != "a"
        if element:
            self._end_block()
            element.stop, self._current = len(self.blocks), element.parent
        return tag

    def _end_block(self) -> None:
        if self._parts:
            text = "".join(self._parts).strip()
            # Space is the only printable whitespace character, so ``isprintable`` detects all the others.
            if "  " in text or not text.isprintable():
                text = " ".join(text.split())
            if text:
                self.blocks.append(
                    Block(
                        text,
                        self._current,
                        min(1.0, self._linked / len(text)),
                        text.count(" ") + 1,
                    )
                )
            self._parts, self._linked = [], 0
