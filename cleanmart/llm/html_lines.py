"""Parse HTML into lines, one per block of visible text, using the standard library parser."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML elements, grouped by how they affect text extraction.
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
PARAGRAPH_TAGS = HEADING_TAGS | {
    "p",
    "pre",
    "blockquote",
    "figcaption",
    "caption",
    "address",
}
LIST_AND_TABLE_TAGS = {
    "ul",
    "ol",
    "li",
    "dl",
    "dt",
    "dd",
    "table",
    "thead",
    "tbody",
    "tr",
    "td",
    "th",
}
BOILERPLATE_TAGS = {"nav", "header", "footer", "aside", "form", "menu", "dialog"}
CONTAINER_TAGS = {
    "html",
    "body",
    "main",
    "article",
    "section",
    "div",
    "center",
    "figure",
    "details",
}
BLOCK_TAGS = (
    PARAGRAPH_TAGS
    | LIST_AND_TABLE_TAGS
    | BOILERPLATE_TAGS
    | CONTAINER_TAGS
    | {"hr", "summary", "fieldset"}
)
VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "wbr",
}
INVISIBLE_TAGS = {
    "title",
    "script",
    "style",
    "noscript",
    "template",
    "svg",
    "iframe",
    "object",
}
FORM_CONTROL_TAGS = {"button", "select", "textarea"}

# Keywords in class, id and role attributes that indicate ads, boilerplate in general,
# and article content.
ADVERT_WORDS = set(
    "ad ads advert advertisement advertising promo sponsor sponsored".split()
)
BOILERPLATE_WORDS = ADVERT_WORDS | set(
    """alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie
    cookies footer header masthead menu modal nav navbar navigation newsletter notice pagination
    popup related replies reply share sharing side sidebar social subscribe toolbar
    widget""".split()
)
ARTICLE_WORDS = {"article", "entry", "post", "story"}

# Classes such as ``has-sidebar`` describe the page rather than the element's own role.
_DESCRIPTIVE_CLASS = re.compile(r"\S*\b(?:has|with|no|tag|category)[-_]\S+")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Python raises when parsing an integer with thousands of digits, which would fail the whole page.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")

# Maps a start tag to the open elements it implicitly closes, whose end tags are optional in HTML.
_CLOSED_BY = {"li": {"li"}, "tr": {"td", "th", "tr"}}
_CLOSED_BY |= {tag: group for group in ({"dt", "dd"}, {"td", "th"}) for tag in group}


@dataclass(eq=False, slots=True)
class Block:
    """A block-level element spanning lines ``[first, end)``, including those of nested blocks."""

    tag: str
    name: str
    parent: "Block | None"
    depth: int
    is_furniture: bool
    first: int
    end: int = 0

    def is_header(self) -> bool:
        """Return whether the block's tag or class marks it as a header."""
        return self.tag == "header" or "header" in self.name.lower()

    def is_story(self) -> bool:
        """Return whether the block's class marks it as an article."""
        return not ARTICLE_WORDS.isdisjoint(_name_words(self.name))


@dataclass(slots=True)
class Line:
    """A block's text, its link character count, and the tag count since the previous line."""

    text: str
    link_chars: int
    tags: int
    block: Block


def _name_words(name: str) -> list[str]:
    return [
        word.lower() for word in _NAME_WORD.findall(_DESCRIPTIVE_CLASS.sub("", name))
    ]


def _is_hidden(attributes: dict) -> bool:
    style = attributes.get("style") or ""
    hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    return hidden or bool(_HIDDEN_STYLE.search(style))


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.lines: list[Line] = []
        self.blocks = [Block("html", "", None, -1, False, 0)]
        self._block = self.blocks[0]
        self._open: list[tuple[str, bool]] = []
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._parts: list[str] = []
        self._link_chars = self._tags = 0

    def _silent(self) -> bool:
        return bool(self._open) and self._open[-1][1]

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.lines.append(Line(text, self._link_chars, self._tags, self._block))
            self._tags = 0
        self._parts, self._link_chars = [], 0

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths[self._open.pop()[0]].pop()
            if self._block.depth == len(self._open):
                self._end_line()
                self._block.end = len(self.lines)
                self._block = self._block.parent

    def handle_starttag(self, tag, attrs):
        self._tags += 1
        if tag in BLOCK_TAGS and not self._silent():
            while self._block.tag == "p" or self._block.tag in _CLOSED_BY.get(tag, ()):
                self._close_from(self._block.depth)
            self._end_line()
        if tag == "br":
            self.handle_data(" ")
        if tag in VOID_TAGS:
            return

        attributes = dict(attrs)
        name = " ".join(filter(None, map(attributes.get, ("class", "id", "role"))))
        words = _name_words(name) if name else ()
        is_boilerplate = tag in BOILERPLATE_TAGS or not BOILERPLATE_WORDS.isdisjoint(
            words
        )
        skip_text = self._silent() or tag in INVISIBLE_TAGS or tag in FORM_CONTROL_TAGS
        skip_text = skip_text or tag not in ("html", "body") and _is_hidden(attributes)
        skip_text = (
            skip_text or tag not in BLOCK_TAGS and not ADVERT_WORDS.isdisjoint(words)
        )
        if tag in BLOCK_TAGS and not skip_text:
            css_class = attributes.get("class") or ""
            self._block = Block(
                tag,
                css_class,
                self._block,
                len(self._open),
                is_boilerplate,
                len(self.lines),
            )
            self.blocks.append(self._block)
        self._depths[tag].append(len(self._open))
        self._open.append((tag, skip_text))

    def handle_endtag(self, tag):
        self._tags += 1
        depths = self._depths[tag]
        # Closing an inline element opened outside the current block must not close that block.
        if depths and (tag in BLOCK_TAGS or depths[-1] > self._block.depth):
            self._close_from(depths[-1])

    def handle_data(self, data):
        if not self._silent():
            self._parts.append(data)
            if self._depths["a"]:
                self._link_chars += len(data.strip())

    def parse_marked_section(self, i, report=1):
        """Skip ``<![...>`` as browsers do. The base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self):
        super().close()
        self._close_from(0)
        self._end_line()
        self._block.end = len(self.lines)


def parse_lines(html: str) -> tuple[list[Line], list[Block]]:
    """Return a page's lines and blocks in document order, tolerating unclosed and stray tags."""
    parser = _LineParser()
    parser.feed(_OVERLONG_CHAR_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", html))
    parser.close()
    return parser.lines, parser.blocks
