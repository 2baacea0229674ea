"""Parse an HTML page into text blocks annotated with their structural context."""

import collections
import enum
import functools
import html
import re
from typing import NamedTuple

import pyarrow as pa


class Zone(enum.IntEnum):
    """How strongly a block's ancestor elements indicate main content. ``FURNITURE`` is boilerplate."""

    FURNITURE = 0
    # Inside a form, or an article nested in boilerplate: some pages wrap all their content that way.
    DOUBTFUL = 1
    PLAIN = 2
    NAMED_CONTENT = 3
    MAIN = 4
    ARTICLE = 5


# A block's scope is the block index range of its nearest ancestor that contains multiple blocks.
BLOCK_TYPE = pa.struct(
    {"text": pa.string(), "tag": pa.string()}
    | dict.fromkeys(("link_chars", "zone", "scope_start", "scope_end"), pa.int32())
)
_BLOCK_FIELDS = BLOCK_TYPE.names
HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")

# HTML tags grouped by their effect on text flow.
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "menu", "nav"}
_BLOCK_TAGS = _BOILERPLATE_TAGS.union(
    HEADING_TAGS,
    "address article blockquote body caption center dd details div dl dt fieldset figcaption "
    "figure form header hr legend li main ol p pre section summary table td th tr ul".split(),
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = set("audio button canvas label object select svg template video".split())
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {"li": ("li",), "tr": ("td", "th", "tr")} | {
    tag: group for group in (("td", "th"), ("dd", "dt"), HEADING_TAGS) for tag in group
}

# Keywords in a class, id or role that indicate boilerplate, a header, or main content.
_BOILERPLATE_WORDS = re.compile(
    r"\b(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav|navbar|navigation|menu\w*|breadcrumbs?"
    r"|pagination|footer|foot|contentinfo|copyright|sidebar|aside|complementary|widget|related"
    r"|recommended|share|sharing|social|cookies?|consent|gdpr|notice|alert|popup|modal|dialog"
    r"|newsletter|subscribe|signup|login|comments?|reply|replies|respond)\b"
)
_HEADER_WORDS = re.compile(r"\b(?:header|masthead)\b")
_CONTENT_WORDS = re.compile(r"\b(?:article|content|entry|main|post|story)\b")
_INLINE_ADVERT_WORDS = re.compile(r"\b(?:ads?|advert\w*|sponsor\w*)\b")
# Modifier classes such as "has-sidebar" do not describe the element's own role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<![a-z])(?:has|with|without|no|tag|category)[-_]\S*"
)

# Unterminated markup matches to the end of the page, so no input is scanned twice.
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"""|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|[!?/][^>]*+>?)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_MAX_CACHED_CHARS = 200


class _Element(NamedTuple):
    tag: str = ""
    block_tag: str = ""
    first_block: int = 0
    zone: Zone = Zone.PLAIN
    # Tracked separately because an article's header is boilerplate but its headline is not.
    heading_zone: Zone = Zone.PLAIN
    is_unseen: bool = False


def page_blocks(page: str) -> list[dict]:
    """Return the page's visible text blocks in document order, as ``BLOCK_TYPE`` records.

    Malformed markup is handled with browser-style error recovery.
    """
    parser, position = _BlockParser(), 0
    while markup := _MARKUP.search(page, position):
        parser.add_text(page[position : markup.start()])
        is_end_tag, tag, attributes = markup.groups("")
        position, tag = markup.end(), tag.lower()
        if is_end_tag:
            parser.close(tag)
        elif tag in _RAW_TEXT_END_PATTERNS and not attributes.endswith("/"):
            position = _RAW_TEXT_END_PATTERNS[tag].search(page, position).start()
        elif tag:
            parser.open(tag, attributes)
    parser.add_text(page[position:])
    parser.close("")
    return parser.blocks


class _BlockParser:
    def __init__(self):
        self.blocks, self._unscoped = [], []
        self._stack = [_Element()]
        self._n_open = collections.defaultdict(int, {"": 1})
        self._pieces = []
        self._link_chars = 0
        self._after_break = False

    def add_text(self, text: str) -> None:
        if text and not self._stack[-1].is_unseen:
            if "&" in text:
                text = html.unescape(_OVERLONG_CHAR_REF_PATTERN.sub("�", text))
            self._pieces.append(text)
            self._link_chars += len(" ".join(text.split())) if self._n_open["a"] else 0
            self._after_break &= text.isspace()

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS or (tag == "br" and self._after_break):
            self._end_block()
        if tag in _BLOCK_TAGS:
            while self._stack[-1].block_tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self.close(self._stack[-1].block_tag)
        elif tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        elif tag == "a":
            self.close(tag)
        is_self_closing = tag in _VOID_TAGS or (attributes.endswith("/") and tag != "a")
        if not is_self_closing and (tag != "a" or "href" in attributes.lower()):
            self._stack.append(self._child(tag, attributes))
            self._n_open[tag] += 1

    def close(self, tag: str) -> None:
        remaining = self._n_open[tag] - 1
        while self._n_open[tag] > max(remaining, 0):
            if self._stack[-1].tag == self._stack[-1].block_tag:
                self._end_block()
            element = self._stack.pop()
            self._n_open[element.tag] -= 1
            start, end = element.first_block, len(self.blocks)
            while end - start > 1 and self._unscoped and self._unscoped[-1] >= start:
                self.blocks[self._unscoped.pop()] |= {
                    "scope_start": start,
                    "scope_end": end,
                }

    def _child(self, tag: str, attributes: str) -> _Element:
        parent = self._stack[-1]
        classify = (
            _classify_element
            if len(attributes) <= _MAX_CACHED_CHARS
            else _classify_element.__wrapped__
        )
        zone, heading_zone, is_hidden = classify(
            tag, attributes, parent.zone, parent.heading_zone
        )
        block_tag = tag if tag in _BLOCK_TAGS else parent.block_tag
        is_hidden |= parent.is_unseen
        return _Element(tag, block_tag, len(self.blocks), zone, heading_zone, is_hidden)

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            element, index = self._stack[-1], len(self.blocks)
            values = (
                text,
                element.block_tag,
                self._link_chars,
                element.zone,
                index,
                index + 1,
            )
            self.blocks.append(dict(zip(_BLOCK_FIELDS, values)))
            self._unscoped.append(index)
        self._pieces, self._link_chars, self._after_break = [], 0, False


@functools.lru_cache(maxsize=1 << 12)
def _classify_element(
    tag: str, attributes: str, outer: Zone, outer_heading: Zone
) -> tuple[Zone, Zone, bool]:
    """Return the element's zone, the zone of its nested headings, and whether it is hidden."""
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    is_hidden = (
        tag in _HIDDEN_TAGS or "hidden" in attrs or attrs.get("aria-hidden") == "true"
    )
    is_hidden |= bool(_HIDDEN_STYLE_PATTERN.search(attrs.get("style", "").lower()))
    names = " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
    names = re.sub("(?<=[a-z])(?=[A-Z])", "-", names).lower()
    words = re.sub("[^a-z]+", " ", _MODIFIER_CLASS_PATTERN.sub("", names))

    if tag in HEADING_TAGS:
        zone = outer_heading
    elif tag in ("html", "body"):
        return outer, outer_heading, False
    elif tag not in _BLOCK_TAGS:
        return (
            outer,
            outer_heading,
            is_hidden or bool(_INLINE_ADVERT_WORDS.search(words)),
        )
    elif tag == "main" or attrs.get("role") == "main":
        zone = max(outer, Zone.MAIN)
    elif tag in _BOILERPLATE_TAGS or _BOILERPLATE_WORDS.search(words):
        zone = Zone.FURNITURE
    elif tag == "header" or _HEADER_WORDS.search(words):
        return (
            Zone.FURNITURE,
            outer if outer > Zone.PLAIN else Zone.FURNITURE,
            is_hidden,
        )
    elif tag == "article":
        zone = Zone.ARTICLE if outer > Zone.FURNITURE else Zone.DOUBTFUL
    elif tag == "form":
        zone = min(outer, Zone.DOUBTFUL)
    elif outer == Zone.PLAIN and _CONTENT_WORDS.search(words):
        zone = Zone.NAMED_CONTENT
    else:
        return outer, outer_heading, is_hidden
    return zone, zone, is_hidden
