"""Parse a web page into visible text blocks and their enclosing elements."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Element categories, as defined by the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup hr legend li main menu nav ol p pre search section summary table td th tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLIED_TAGS = frozenset("html head body tbody thead tfoot".split())
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe label noscript object script select style svg template textarea title video".split()
)
# Start tag -> (open tags it implicitly closes, scope tags that prevent this if opened more recently).
_IMPLICIT_CLOSE_RULES = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
    "a": (("a",), ("td", "th")),
}
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True)
class Element:
    """A block-level element. ``parent`` is an index into the page's element list, where index 0 is the root."""

    tag: str
    parent: int
    classes: str = ""
    names: str = ""


@dataclass(slots=True)
class Block:
    """A run of text between block boundaries, with the index of its enclosing element and its link density."""

    text: str
    element: int
    link_share: float


def parse_blocks(html: str) -> tuple[list[Element], list[Block], str]:
    """Return a page's block elements and text blocks in order, and its title. Malformed HTML is parsed best-effort."""
    parser = _BlockParser()
    # HTMLParser raises on unknown marked sections, which browsers treat as comments, and on huge numeric references.
    parser.feed(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", html.replace("<![", "<! [")))
    parser.close()
    parser.end_block()
    return parser.elements, parser.blocks, " ".join(parser.title.split())


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.elements = [Element("body", 0)]
        self.blocks = []
        self.title = ""
        # Stack of open tags: (tag name, index of the innermost block element, is hidden, is inside a link).
        self.open = [("body", 0, False, False)]
        self.depths: dict[str, list[int]] = {}
        self.pieces: list[str] = []
        self.visible: Counter[bool] = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _IMPLIED_TAGS:
            return
        if tag in _BLOCK_TAGS and not self.in_hidden_inline():
            self.end_block()
            self.close_any(
                ("p", *HEADING_TAGS) if tag == "p" or tag in HEADING_TAGS else ("p",)
            )
        if tag in _IMPLICIT_CLOSE_RULES:
            self.close_any(*_IMPLICIT_CLOSE_RULES[tag])
        if tag in _VOID_TAGS:
            self.handle_data(" " if tag == "br" else "")
            return
        _, element_index, hidden, in_link = self.open[-1]
        attributes = {name: value or "" for name, value in attrs}
        if tag in _BLOCK_TAGS:
            names = " ".join(
                attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
            ).strip()
            self.elements.append(
                Element(tag, element_index, attributes.get("class", ""), names)
            )
            element_index = len(self.elements) - 1
        hidden = (
            hidden
            or tag in _NON_TEXT_TAGS
            or bool(attributes)
            and _is_hidden(attributes)
        )
        self.depths.setdefault(tag, []).append(len(self.open))
        self.open.append(
            (tag, element_index, hidden, in_link or tag == "a" and "href" in attributes)
        )

    def handle_endtag(self, tag: str) -> None:
        if tag == "p" and not self.open[-1][2]:
            self.end_block()
        # A formatting element's end tag must not close a block that was opened inside it.
        if (
            tag in _BLOCK_TAGS
            or tag in _NON_TEXT_TAGS
            or tag == "a"
            or self.open[self.depth_of((tag,))][1] == self.open[-1][1]
        ):
            self.close_any(tuple(HEADING_TAGS) if tag in HEADING_TAGS else (tag,))

    def handle_data(self, data: str) -> None:
        tag, _, hidden, in_link = self.open[-1]
        if tag == "title":
            self.title = self.title or data
        elif not hidden:
            self.pieces.append(data)
            self.visible[in_link] += len(data.strip())

    def in_hidden_inline(self) -> bool:
        return self.open[-1][2] and self.depth_of(tuple(_NON_TEXT_TAGS)) > 0

    def depth_of(self, tags: tuple[str, ...]) -> int:
        return max(
            [depths[-1] for tag in tags if (depths := self.depths.get(tag))], default=0
        )

    def close_any(
        self, tags: tuple[str, ...], scope_tags: tuple[str, ...] = ()
    ) -> None:
        depth = self.depth_of(tags)
        if depth and depth > self.depth_of(scope_tags):
            if self.open[depth - 1][1] != self.open[-1][1] and not self.open[depth][2]:
                self.end_block()
            while len(self.open) > depth:
                self.depths[self.open.pop()[0]].pop()

    def end_block(self) -> None:
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                self.blocks.append(
                    Block(
                        text,
                        self.open[-1][1],
                        self.visible[True] / self.visible.total(),
                    )
                )
            self.pieces.clear()
            self.visible.clear()


def _is_hidden(attributes: dict[str, str]) -> bool:
    hidden_by_style = (
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")) is not None
    )
    return (
        hidden_by_style
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )
