"""Parse HTML into blocks of visible text, each labeled with its page zone."""

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Zones inferred from markup, ordered from boilerplate (``FURNITURE``) to definite content. A block
# is ``HEADLINED`` if it is in the smallest container holding a headline and the text after it.
FURNITURE, LIKELY_FURNITURE, UNMARKED, HEADLINED, MAIN, ARTICLE = range(6)
_HIDDEN = -1

# Elements that start a new line of text.
_BLOCK_TAGS = """
    address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol
    p pre section summary table tbody td tfoot th thead tr ul
""".split()
_ROOT_TAG = "#document"
TAG_IDS = {tag: tag_id for tag_id, tag in enumerate([_ROOT_TAG, *_BLOCK_TAGS])}

# Elements with no end tag, and elements implicitly closed by a sibling with the same tag.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = {"dd", "dt", "li", "td", "th", "tr"}

# Elements with no readable content, and boilerplate elements around the main content.
_HIDDEN_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "menu", "nav"}

# Keywords used to classify an element by its class, id or role.
_BOILERPLATE_KEYWORDS = set(
    "comment comments complementary contentinfo disqus navigation".split()
)
_LIKELY_BOILERPLATE_KEYWORDS = set("""
    ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs consent cookie cookies
    footer masthead menu modal nav navbar newsletter notice pagination popup promo related replies
    reply share sharing sidebar social sponsor sponsored subscribe widget
    """.split())
_ARTICLE_NAMES = re.compile(r"(article|entry|post|story)([-_]*(body|content|text))?")
_MAIN_NAMES = re.compile(r"content|main([-_]*content)?")

# Classes such as "has-sidebar" or "tag-social" describe the content, not the element's role.
_MODIFIER_CLASS_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")

_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|iframe)(?=[\s/>])(?:[^>]*/>|.*?(?:</\1[^>]*>?|\Z))
      | [!?][^>]*>?
      | (/?[a-z][^\s/>]*) ((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+) >?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([\w-]++)\s*+(?:=\s*+("[^"]*"|'[^']*'|\S*))?""")
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#\d{100,};?")


class Block(NamedTuple):
    """A whitespace-normalized line of text with its enclosing tag id and zone."""

    text: str
    tag: int
    zone: int


def extract_text_blocks(pages: Iterable[str | None]) -> Iterator[list[Block]]:
    """Yield each page's blocks in document order, with character references decoded.

    Scripts, styles, comments and hidden elements are skipped. Missing and unmatched end tags are
    tolerated. A truncated page yields the blocks parsed so far, and a null page an empty list.
    """
    classify_zone = lru_cache(maxsize=4096)(_classify_zone)
    for html in pages:
        parser = _PageParser(classify_zone)
        parts = _MARKUP.split(html or "")
        parser.read_text(parts[0])
        for tag, attributes, text in zip(parts[2::4], parts[3::4], parts[4::4]):
            if tag and tag[0] == "/":
                parser.read_end(tag[1:].lower())
            elif tag:
                parser.read_start(tag.lower(), attributes)
            if text:
                parser.read_text(text)
        parser.close(_ROOT_TAG)
        yield parser.blocks


class _PageParser:
    """Collects text blocks, tracking open elements as a stack of (tag, zone, first block index)."""

    def __init__(self, classify_zone: Callable[[str, str, int], int]):
        self.blocks = []
        self._zone_of = classify_zone
        self._open = [(_ROOT_TAG, UNMARKED, 0)]
        self._open_counts = Counter()
        self._texts = []
        self._in_link = False
        self._linked = 0
        self._headline = -1

    def read_text(self, text: str) -> None:
        if self._open[-1][1] == _HIDDEN:
            return
        if "&" in text:
            text = unescape(
                _OVERLONG_CHAR_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text)
            )
        self._texts.append(text)
        if self._in_link:
            self._linked += len(text.strip())

    def read_start(self, tag: str, attributes: str) -> None:
        is_block = tag in TAG_IDS
        if is_block and self._open[-1][1] != _HIDDEN:
            self._end_block()
        innermost_tag = self._open[-1][0]
        ends_paragraph = innermost_tag == "p" and is_block and tag != "br"
        if ends_paragraph or innermost_tag == tag and tag in _IMPLICITLY_CLOSED_TAGS:
            self.close(innermost_tag)
        if tag == "a":
            self._in_link = True
        if tag in _VOID_TAGS or not is_block and attributes.endswith("/"):
            return

        zone = self._zone_of(tag, attributes, self._open[-1][1])
        if not is_block:
            # Drop inline boilerplate without splitting the enclosing block.
            if zone != _HIDDEN and not zone < UNMARKED <= self._open[-1][1]:
                return
            zone = _HIDDEN
        self._open.append((tag, zone, len(self.blocks)))
        self._open_counts[tag] += 1

    def read_end(self, tag: str) -> None:
        if tag in TAG_IDS and self._open[-1][1] != _HIDDEN:
            self._end_block()
        if tag == "a":
            self._in_link = False
        if self._open_counts.get(tag):
            self.close(tag)

    def _end_block(self) -> None:
        if not self._texts:
            return
        if text := " ".join("".join(self._texts).split()):
            tag, zone, _ = self._open[-1]
            if tag == "h1" and zone == UNMARKED:
                self._headline = len(self.blocks)
            is_menu = (
                zone != ARTICLE and tag != "h1" and 3 * self._linked > 2 * len(text)
            )
            self.blocks.append(
                Block(text, TAG_IDS[tag], FURNITURE if is_menu else zone)
            )
        self._texts, self._linked = [], 0

    def close(self, tag: str) -> None:
        """Close the innermost element with this tag, along with its open descendants."""
        closed_tag = None
        while closed_tag != tag:
            closed_tag, zone, first_block = self._open[-1]
            if zone != _HIDDEN:
                self._end_block()
            self._open.pop()
            self._open_counts[closed_tag] -= 1
            if (
                closed_tag in ("div", "td")
                and first_block <= self._headline < len(self.blocks) - 1
            ):
                self.blocks[first_block:] = map(
                    _mark_headlined, self.blocks[first_block:]
                )
                self._headline = -1


def _mark_headlined(block: Block) -> Block:
    return block._replace(zone=HEADLINED) if block.zone == UNMARKED else block


def _classify_zone(tag: str, attributes: str, outer: int) -> int:
    """Return an element's zone from its tag, its attributes and its parent's zone, ``outer``."""
    attrs = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes.lower())
    }
    if outer == _HIDDEN or tag in _HIDDEN_TAGS or "hidden" in attrs:
        return _HIDDEN
    if "style" in attrs and _INVISIBLE_STYLE.search(attrs["style"]):
        return _HIDDEN
    if tag in ("html", "body"):
        return outer

    names = [
        n
        for key in ("class", "id", "role", "itemprop")
        for n in attrs.get(key, "").split()
    ]
    keywords = {
        w
        for n in names
        if not n.startswith(_MODIFIER_CLASS_PREFIXES)
        for w in re.split("[-_]", n)
    }
    if (
        outer == FURNITURE
        or tag in _BOILERPLATE_TAGS
        or keywords & _BOILERPLATE_KEYWORDS
    ):
        return FURNITURE
    if tag == "form" or keywords & _LIKELY_BOILERPLATE_KEYWORDS:
        return LIKELY_FURNITURE
    if (
        outer == ARTICLE
        or tag == "article"
        or any(map(_ARTICLE_NAMES.fullmatch, names))
    ):
        return ARTICLE
    if outer == MAIN or tag == "main":
        return MAIN
    if tag == "header" or "header" in keywords:
        return LIKELY_FURNITURE
    return (
        MAIN if outer == UNMARKED and any(map(_MAIN_NAMES.fullmatch, names)) else outer
    )
