"""Parse HTML into a block-level outline of nested elements, their roles and their text."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

from xxhash import xxh3_64_intdigest

# Layout containers, and block-level elements that hold body text.
CONTAINERS = frozenset(
    "article aside center details dialog div fieldset footer form header main menu nav section "
    "td th".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCKS = (
    CONTAINERS
    | HEADINGS
    | frozenset(
        "address blockquote caption dd dl dt figcaption figure hgroup hr li ol p pre summary table "
        "tr ul".split()
    )
)

# Boilerplate is identified by tag, or by a keyword in the class, id or role attribute.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg video".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar "
    "navigation newsletter notice popup promo related replies share sidebar social sponsor "
    "sponsored subscribe".split()
)

# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# Every branch also matches the end of input, so malformed markup causes no backtracking.
_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
           | [!?/][^>]*(?:>|\Z) )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(slots=True, eq=False)
class Element:
    """A block element. ``token`` hashes its path from the root to distinguish a tag's roles."""

    tag: str
    parent: Element | None = None
    token: int = 0
    is_named: bool = False
    is_furniture: bool = False
    unnamed_children: int = 0


@dataclass(slots=True, eq=False)
class Block:
    """A text block. ``prose`` is the number of characters outside links."""

    parent: Element
    token: int
    text: str
    prose: int


@dataclass
class Outline:
    """A parsed page. ``nodes`` holds all elements and text blocks in document order."""

    root: Element = field(default_factory=lambda: Element("body"))
    nodes: list[Element | Block] = field(default_factory=list)
    elements: list[Element] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)


def outline(html: str | None) -> Outline:
    """Parse HTML, tolerating malformed markup and discarding scripts, styles and comments."""
    parser = _OutlineParser()
    parts = _MARKUP.split(html or "")
    parser.add_text(parts[0])
    for slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if slash:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    parser.finish_block()
    return parser.page


def _hash_token(parent: Element, name: str) -> int:
    return xxh3_64_intdigest(name.encode(), parent.token) >> 1


class _OutlineParser:
    def __init__(self):
        self.page = Outline()
        self._current = self.page.root
        self._open = Counter()
        self._pieces = []
        self._linked = 0
        self._in_link = False
        # State for skipping inline boilerplate: its tag, nesting depth and parent element.
        self._muting, self._muted, self._muted_in = "", 0, self._current

    def add_text(self, text: str) -> None:
        if not self._muted:
            self._pieces.append(unescape(text))
            # Include the separating space in the link's character count.
            self._linked += len(text) + 1 if self._in_link else 0

    def finish_block(self) -> None:
        if self._pieces:
            text = " ".join("".join(self._pieces).split())
            if text:
                prose_chars = max(len(text) - self._linked, 0)
                block = Block(
                    self._current, _hash_token(self._current, text), text, prose_chars
                )
                self.page.nodes.append(block)
                self.page.blocks.append(block)
            self._pieces, self._linked = [], 0

    def start(self, tag: str, attributes: str) -> None:
        words, is_boilerplate = self._described(tag, attributes)
        if tag in BLOCKS:
            self.finish_block()
            while (
                self._current.tag == "p"
                or self._current.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._leave()
            if tag != "hr":
                self._enter(tag, words, is_boilerplate or self._muted > 0)
        elif tag == "br":
            self.add_text(" ")
        elif tag in _VOID_TAGS or attributes.endswith("/") and tag != "a":
            return
        elif self._muted:
            self._muted += tag == self._muting
        elif is_boilerplate:
            self._muting, self._muted, self._muted_in = tag, 1, self._current
        elif tag == "a":
            self._in_link = True

    def end(self, tag: str) -> None:
        if tag in BLOCKS:
            self.finish_block()
            target_depth = self._open[tag] - 1
            while self._open[tag] > max(target_depth, 0):
                self._leave()
        elif self._muted and tag == self._muting:
            self._muted -= 1
        elif tag == "a":
            self._in_link = False

    def _described(self, tag: str, attributes: str) -> tuple[list[str], bool]:
        """Return an element's class, id and role words, and whether it is boilerplate or hidden."""
        words, is_hidden = [], False
        if attributes:
            attrs = {
                name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)
            }
            names = " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
            words = [word.lower() for word in _NAME_WORD.findall(names)]
            is_hidden = "hidden" in attrs or "display:none" in attrs.get(
                "style", ""
            ).replace(" ", "")
        markers = BOILERPLATE_WORDS.intersection(words) | (BOILERPLATE_TAGS & {tag})
        # An article's own header contains its title, so it is not boilerplate.
        is_title = markers == {"header"} and (
            self._open["article"] > 0 or tag in HEADINGS
        )
        return words, is_hidden or bool(markers) and not is_title

    def _enter(self, tag: str, words: list[str], is_boilerplate: bool) -> None:
        parent, role = self._current, " ".join(words)
        if not words and tag in ("div", "td"):
            # Unnamed containers can only be distinguished by sibling position.
            parent.unnamed_children += 1
            role = str(parent.unnamed_children)
        self._current = Element(
            tag,
            parent,
            _hash_token(parent, f"<{tag} {role}"),
            bool(words),
            is_boilerplate,
        )
        self._open[tag] += 1
        self.page.nodes.append(self._current)
        self.page.elements.append(self._current)

    def _leave(self) -> None:
        if self._muted and self._current is self._muted_in:
            self._muted = 0
        self._open[self._current.tag] -= 1
        self._current, self._in_link = self._current.parent, False
