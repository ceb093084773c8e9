"""HTML parsing into text blocks and a tree of the block-level tags that contain them."""

import html
import re
import zlib

from candlemill.llm.wrappers import TEXT, Pattern, Slot, fold_repeats

HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
# Token suffixes for elements that the markup identifies as boilerplate or as a header.
FURNITURE, HEADER = " furniture", " header"

_MAX_DEPTH = 48
_BOILERPLATE_TAGS = frozenset({"aside", "dialog", "footer", "form", "menu", "nav"})
_BLOCK_TAGS = (
    HEADINGS
    | _BOILERPLATE_TAGS
    | frozenset(
        "address article blockquote br caption center dd details div dl dt fieldset figcaption "
        "figure header hgroup hr li main ol p pre section summary table td th tr ul".split()
    )
)
# Open elements that each start tag implicitly closes, in addition to paragraphs and headings.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies footer masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related replies share sidebar social sponsor "
    "sponsored subscribe".split()
)

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_NON_CONTENT_TAGS = (
    "script|style|title|noscript|template|svg|iframe|textarea|select|button"
)
# An unterminated tag, comment or script matches to the end of the page to avoid rescanning.
_MARKUP = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
          |({_NON_CONTENT_TAGS})(?![^\s/>]){_ATTRIBUTES}(?<!/)>.*?(?:</\1\s*+>|\Z)
          |(/?[a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)
          |[!?][^>]*+(?:>|\Z))""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_MODIFIER = re.compile(r"(?:has|with|no|tag|category)[-_]")
_LETTERS = re.compile(r"[a-z]+")
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")


def parse_page(markup: str) -> tuple[Pattern, list[str]]:
    """Parse HTML into a pattern with repeats collapsed, and the text blocks its slots index.

    Inline tags are stripped and ``<br>`` ends a block. Missing end tags are inferred, unmatched
    end tags only end the current block, and elements without text are dropped.
    """
    parser = _PageParser()
    parts = _MARKUP.split(markup)
    parser.add_text(parts[0])
    for raw_tag, attributes, text in zip(
        parts[2::4], parts[3::4], parts[4::4], strict=True
    ):
        if raw_tag:
            tag = raw_tag.lower().lstrip("/")
            if tag == "a":
                parser.in_link = raw_tag[0] != "/" and "href" in attributes.lower()
            elif tag in _BLOCK_TAGS:
                parser.end_block()
                if raw_tag[0] == "/":
                    parser.close(tag)
                elif tag not in ("br", "hr"):
                    parser.open(tag, attributes)
        if text:
            parser.add_text(text)
    return parser.finish(), parser.blocks


class _PageParser:
    """Tracks the stack of open elements and the current text block while parsing a page."""

    def __init__(self):
        self.blocks: list[str] = []
        self.in_link = False
        self._tags = ["html"]
        self._open = [Pattern("html", [])]
        self._pieces: list[str] = []
        self._link_chars = 0
        self._slots: list[Slot] = []
        self._open_furniture = 0
        self._content_digest = 0

    def add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(
                _OVERSIZED_CHAR_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text)
            )
        self._pieces.append(text)
        if self.in_link:
            self._link_chars += len(text)

    def end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            encoded = text.encode()
            # Exclude ads and menus from the digest so duplicate articles count as one page.
            if not (self._open_furniture or self._link_chars >= len(text)):
                self._content_digest = zlib.crc32(encoded, self._content_digest)
            slot = Slot(
                len(text), min(self._link_chars, len(text)), zlib.crc32(encoded)
            )
            slot.blocks.append(len(self.blocks))
            self._open[-1].children.append(Pattern(TEXT, [], slot))
            self._slots.append(slot)
            self.blocks.append(text)
            self.in_link = False
        self._pieces, self._link_chars = [], 0

    def open(self, tag: str, attributes: str) -> None:
        implied_end_tags = _IMPLIED_END_TAGS.get(tag, ())
        while (
            (current_tag := self._tags[-1]) == "p"
            or current_tag in HEADINGS
            or current_tag in implied_end_tags
        ):
            self._close_last()
        if len(self._tags) > _MAX_DEPTH:
            self._close_last()
        self._tags.append(tag)
        self._open.append(Pattern(_normalize_start_tag(tag, attributes), []))
        self._open_furniture += self._open[-1].token.endswith(FURNITURE)

    def close(self, tag: str) -> None:
        if tag in self._tags:
            while self._close_last() != tag:
                pass

    def finish(self) -> Pattern:
        self.end_block()
        while len(self._tags) > 1:
            self._close_last()
        root = self._open[0]
        root.children = fold_repeats(root.children)
        for slot in self._slots:
            slot.page, slot.pages = self._content_digest, 1
        return root

    def _close_last(self) -> str:
        element = self._open.pop()
        self._open_furniture -= element.token.endswith(FURNITURE)
        if element.children:
            if len(element.children) > 1:
                element.children = fold_repeats(element.children)
            if element.token == "div":
                # Distinguish anonymous divs by their first child.
                element.token += (
                    f" of={element.children[0].token.partition(' ')[0].lstrip('(')}"
                )
            self._open[-1].children.append(element)
        return self._tags.pop()


def _normalize_start_tag(tag: str, attributes: str) -> str:
    """Normalize a start tag to a token that is stable across pages.

    Keeps the tag and its first class, id or role name, with digits removed.
    """
    if not attributes:
        return tag + (
            FURNITURE if tag in _BOILERPLATE_TAGS else HEADER if tag == "header" else ""
        )
    attribute_values = {
        key: "".join(value) for key, *value in _ATTRIBUTE.findall(attributes.lower())
    }
    names = " ".join(
        attribute_values.get(key, "") for key in ("class", "id", "role")
    ).split()
    words_per_name = [
        _LETTERS.findall(name) for name in names if not _MODIFIER.match(name)
    ]
    token = f"{tag} .{'-'.join(words_per_name[0])[:40]}" if words_per_name else tag
    keywords = {word for words in words_per_name for word in words}
    is_hidden = "hidden" in attribute_values or "display:none" in attribute_values.get(
        "style", ""
    ).replace(" ", "")
    if is_hidden or tag in _BOILERPLATE_TAGS or keywords & _BOILERPLATE_WORDS:
        return token + FURNITURE
    return token + HEADER if "header" in keywords or tag == "header" else token
