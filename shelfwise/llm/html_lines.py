"""Extract lines of text from a page using the standard library's event-based HTML parser.

A line is the text between two block boundaries, so minified and indented pages give the same lines.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags grouped by role.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd details dl dt figcaption figure header hgroup li ol p pre "
    "summary table tbody td tfoot th thead tr ul".split()
)
BLOCK_TAGS = PROSE_TAGS | frozenset(
    "article aside body br center dialog div fieldset footer form hr html main menu nav "
    "section".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
EMPHASIS_TAGS = frozenset(
    "abbr b cite code em font i mark q s small span strong sub sup u".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())

# Maps a start tag to the open elements it implicitly closes, as their end tags are optional.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Words in a class, id or role attribute that commonly mark boilerplate around an article.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies dialog footer header masthead menu "
    "modal nav navbar navigation newsletter notice pagination popup promo related replies reply "
    "share sidebar social sponsor sponsored subscribe".split()
)
# Names containing one of these (e.g. "has-sidebar") describe the page rather than the element.
QUALIFIERS = frozenset("category has no tag with without".split())
# A header whose name contains one of these is an article header rather than a site header.
ARTICLE_WORDS = frozenset("article entry post story".split())

_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_UNFINISHED_MARKUP = re.compile(r"<[A-Za-z!/?]")
# Python rejects integer strings with thousands of digits; eight already exceed every code point.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_FEED_CHARS = 1 << 20


@dataclass(eq=False)
class Block:
    """A block-level element. Counts include all descendants, and ``furniture`` marks boilerplate.

    The title is an ``h1``, or any heading repeated in the page's ``<title>``. ``holds_title`` is
    set if the block contains the title at any depth, and ``headed`` if it is a direct child.
    """

    tag: str
    parent: "Block | None" = None
    style_class: str = ""
    furniture: bool = False
    holds_title: bool = False
    headed: bool = False
    chars: int = 0
    link_chars: int = 0
    lines: int = 0

    @property
    def kind(self) -> tuple:
        """Grouping key shared by sibling blocks with the same tag and class."""
        return self.parent, self.tag, self.style_class


@dataclass
class Line:
    """A line of text and its block. ``tags`` counts non-emphasis tags since the previous line."""

    text: str
    link_chars: int
    tags: int
    block: Block


def parse_lines(html: str) -> tuple[list[Line], list[Block]]:
    """Parse a page into its visible text lines and its blocks, both in document order."""
    parser, html = _LineParser(), _LONG_REFERENCE.sub(r"&#\1", html)
    for start in range(0, len(html), _FEED_CHARS):
        parser.feed(html[start : start + _FEED_CHARS])
    parser.close()
    return parser.lines, parser.blocks


def _has_boilerplate_name(attributes: dict[str, str | None], in_article: bool) -> bool:
    for key in ("class", "id", "role"):
        for name in (attributes.get(key) or "").split():
            words = {word.lower() for word in _NAME_WORDS.findall(name)}
            if in_article or words & ARTICLE_WORDS:
                words.discard("header")
            if words & BOILERPLATE_WORDS and not words & QUALIFIERS:
                return True
    return False


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDING_STYLE.search(attributes.get("style") or "")
    )


class _LineParser(HTMLParser):
    """Tracks the open element stack and current line; tolerates missing and unmatched end tags."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.blocks = [Block("html")]
        self._block = self.blocks[0]
        self._open: list[tuple[str, bool]] = []
        self._open_tags: Counter[str] = Counter()
        self._muted = 0
        self._page_title = ""
        self._pieces: list[str] = []
        self._link_chars = 0
        self._tags = 0

    def handle_starttag(self, tag, attrs):
        if tag in BLOCK_TAGS:
            self._end_line()
            if tag != "br":
                self._end_implied(tag)
        elif tag == "a" and self._open and self._open[-1][0] == "a":
            self._pop()
        self._tags += tag not in EMPHASIS_TAGS
        if tag not in VOID_TAGS:
            self._push(tag, dict(attrs))

    def handle_endtag(self, tag):
        self._tags += tag not in EMPHASIS_TAGS
        if self._open_tags[tag]:
            self._pop_through(tag)
        elif tag in ("p", "br"):
            self._end_line()

    def handle_data(self, data):
        if not self._muted:
            self._pieces.append(data)
            if self._open_tags["a"]:
                self._link_chars += len(" ".join(data.split()))
        elif self._open[-1][0] == "title" and not self._page_title:
            self._page_title = " ".join(data.split())

    def parse_marked_section(self, i, report=1):
        """Parse ``<![...`` as a comment, like browsers; the base class rejects unknown sections."""
        return self.parse_bogus_comment(i, report)

    def close(self):
        """Finish parsing. Unterminated markup is dropped, as in browsers, rather than reparsed."""
        if not _UNFINISHED_MARKUP.match(self.rawdata):
            super().close()
        self._end_line()
        while self._open:
            self._pop()

    def _push(self, tag: str, attributes: dict[str, str | None]) -> None:
        if tag == "a" and "href" not in attributes:
            return
        in_article = bool(self._open_tags["article"] or self._open_tags["main"])
        is_page_container = tag in ("html", "body", "main")
        has_boilerplate_name = (
            bool(attributes)
            and not is_page_container
            and _has_boilerplate_name(attributes, in_article)
        )
        suppresses_text = (
            tag in INVISIBLE_TAGS
            or bool(attributes)
            and not is_page_container
            and _is_hidden(attributes)
        )
        if tag in BLOCK_TAGS:
            has_boilerplate_tag = tag in BOILERPLATE_TAGS and not (
                tag == "header" and in_article
            )
            self._block = Block(
                tag,
                self._block,
                attributes.get("class") or "",
                has_boilerplate_name or has_boilerplate_tag,
            )
            self._block.holds_title = tag in ("h1", "main")
            self.blocks.append(self._block)
        elif has_boilerplate_name and not (
            self._open_tags["pre"] or self._open_tags["code"]
        ):
            suppresses_text = True
        self._open.append((tag, suppresses_text))
        self._open_tags[tag] += 1
        self._muted += suppresses_text

    def _pop(self) -> str:
        tag, suppresses_text = self._open.pop()
        self._open_tags[tag] -= 1
        self._muted -= suppresses_text
        if tag in BLOCK_TAGS:
            self._end_line()
            child, self._block = self._block, self._block.parent
            self._block.chars += child.chars
            self._block.link_chars += child.link_chars
            self._block.lines += child.lines
            self._block.holds_title |= child.holds_title
            self._block.headed |= child.holds_title and tag in HEADING_TAGS
        return tag

    def _pop_through(self, tag: str) -> None:
        while self._pop() != tag:
            pass

    def _end_implied(self, tag: str) -> None:
        while self._block.tag == "p" or self._block.tag in IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._pop_through(self._block.tag)

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.lines.append(Line(text, self._link_chars, self._tags, self._block))
            self._block.chars += len(text)
            self._block.link_chars += self._link_chars
            self._block.lines += 1
            if self._block.tag in HEADING_TAGS and 2 * len(text) > len(
                self._page_title
            ):
                self._block.holds_title |= text in self._page_title
            self._tags = 0
        self._pieces, self._link_chars = [], 0
