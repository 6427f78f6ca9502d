"""Parse an HTML page into text blocks, each with the hash of its enclosing element subtree.

A subtree's hash covers its tag, its own text and the hashes of its block-level children, but not
attributes. If a subtree is duplicated, so are all its descendants, so a block only needs the hash
of its innermost element. Each block is also assigned a zone, a content class inferred from markup.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import accumulate

import xxhash

# Zones by increasing content confidence. FURNITURE is boilerplate; STORY is an inferred article.
FURNITURE, BODY, MAIN, STORY, ARTICLE = range(5)

# Tag sets from the HTML standard.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = set(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup html legend li main menu nav ol
    p pre search section summary table tbody td tfoot th thead tr ul""".split()
)
_NON_TEXT_TAGS = set(
    """audio button canvas datalist iframe noembed noframes noscript object script select style svg
    template textarea title video""".split()
)
# Open elements implicitly closed by each start tag. Every block tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, ARIA roles and class or id keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = set("aside dialog footer form menu nav search".split())
_BOILERPLATE_ROLES = set(
    """alert alertdialog banner comment complementary contentinfo dialog form menu menubar
    navigation search""".split()
)
_BOILERPLATE_WORDS = set(
    """ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs
    comment comments consent cookie cookies disqus footer gdpr masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo related replies reply share sharing
    sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Modifier classes such as "has-sidebar" or "tag-cookies" do not indicate the element's own role.
_MODIFIER_NAME = re.compile(r"(?:^|[-_])(?:has|with|without|no)[-_]|^(?:category|tag)-")
_MAIN_NAME = re.compile(
    r"(?:main|article|post|entry|story)(?:[-_]?(?:body|content|text))?|content"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_MENU_LINK_DENSITY = 0.7
_MAIN_CONTENT_RATIO = 0.5


@dataclass
class Block:
    text: str
    zone: int
    is_headline: bool
    subtree: int = 0


@dataclass
class _Element:
    tag: str
    zone: int
    is_mute: bool = False
    first_block: int = 0
    content: list[str] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)


def extract_text_blocks(html: str) -> list[Block]:
    """Return non-empty blocks in page order, with HTML entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    parser.feed(html.removeprefix("\ufeff"))
    parser.close()
    _mark_main_content(parser.blocks, parser.around_headlines)
    return parser.blocks


def _mark_main_content(blocks: list[Block], headline_div_spans: list[slice]) -> None:
    """Promote the zone of the innermost ``div`` containing a headline and most of the body text."""
    text_lengths = (
        len(b.text) * (b.zone > FURNITURE and not b.is_headline) for b in blocks
    )
    prefix_sums = (
        list(accumulate(text_lengths, initial=0)) if headline_div_spans else []
    )
    for span in headline_div_spans:
        if (
            prefix_sums[span.stop] - prefix_sums[span.start]
            > _MAIN_CONTENT_RATIO * prefix_sums[-1]
        ):
            max_zone = max(
                block.zone for block in blocks[span] if not block.is_headline
            )
            for block in blocks[span]:
                block.zone = (
                    max(max_zone, STORY) if block.zone == max_zone else block.zone
                )
            return


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self.around_headlines: list[slice] = []
        self._last_headline = -1
        self._open = [_Element("", BODY)]
        self._open_blocks = self._open.copy()
        self._open_tags = Counter([""])
        self._text: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            if tag in ("br", "hr") and not self._open[-1].is_mute:
                self._end_block()
            return
        if tag in _BLOCK_TAGS:
            while (
                open_tag := self._open_blocks[-1].tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(open_tag)
        elif tag == "a":
            self.handle_endtag("a")
        parent, attributes = self._open[-1], dict(attrs)
        zone = _classify_zone(tag, attributes, parent.zone)
        element = _Element(
            tag, zone, parent.is_mute or tag in _NON_TEXT_TAGS or _is_hidden(attributes)
        )
        if tag in _BLOCK_TAGS:
            self._end_block()
            element.first_block = len(self.blocks)
            self._open_blocks.append(element)
        elif zone == FURNITURE and parent.zone != FURNITURE:
            element.is_mute = True
        self._open.append(element)
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        """Close the innermost element with this tag, along with any unclosed descendants."""
        target_depth = self._open_tags[tag] - 1
        while 0 <= target_depth < self._open_tags[tag]:
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            if element is self._open_blocks[-1]:
                self._end_subtree()

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_mute:
            self._text.append(data)
            if self._open_tags["a"]:
                self._link_chars += sum(map(len, data.split()))

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the inherited method raises on unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        # Discard a tag or comment truncated at the end of the page so it is not emitted as text.
        if re.match(r"<[A-Za-z/!?]", self.rawdata):
            self.rawdata = ""
        super().close()
        self.handle_endtag("")

    def _end_block(self) -> None:
        if words := "".join(self._text).split():
            parent = self._open_blocks[-1]
            text = " ".join(words)
            block = Block(text, parent.zone, parent.tag == "h1")
            is_link_dense = self._link_chars >= _MENU_LINK_DENSITY * (
                len(text) - len(words) + 1
            )
            if (
                is_link_dense
                and parent.zone < ARTICLE
                and not (block.is_headline and parent.zone == MAIN)
            ):
                block.zone = FURNITURE
            if block.is_headline and block.zone > FURNITURE:
                self._last_headline = len(self.blocks)
            parent.content.append(text)
            parent.blocks.append(block)
            self.blocks.append(block)
        self._text, self._link_chars = [], 0

    def _end_subtree(self) -> None:
        self._end_block()
        element = self._open_blocks.pop()
        subtree_hash = (
            xxhash.xxh64_intdigest("\n".join([element.tag, *element.content]).encode())
            >> 1
        )
        for block in element.blocks:
            block.subtree = subtree_hash
        if element.tag == "div" and self._last_headline >= element.first_block:
            self.around_headlines.append(slice(element.first_block, len(self.blocks)))
        if self._open_blocks and element.content:
            self._open_blocks[-1].content.append(f" {subtree_hash}")


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style") or "")
    )


def _classify_zone(
    tag: str, attributes: dict[str, str | None], parent_zone: int
) -> int:
    """Return an element's zone based on its tag, attributes and ``parent_zone``."""
    role = attributes.get("role")
    if tag == "main" or role == "main":
        return max(parent_zone, MAIN)
    if parent_zone == FURNITURE or tag in ("html", "body"):
        return parent_zone
    # Ignore heading ids, which only repeat the heading text.
    element_id = attributes.get("id") if not tag[1:].isdigit() else None
    names = f"{attributes.get('class') or ''} {element_id or ''}".split()
    names = [name for name in names if not _MODIFIER_NAME.search(name)]
    words = {word.lower() for name in names for word in _NAME_WORD.findall(name)}
    if (
        tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or words & _BOILERPLATE_WORDS
    ):
        return FURNITURE
    if parent_zone == BODY and (tag == "header" or "header" in words):
        return (
            parent_zone if words & {"article", "entry", "post", "story"} else FURNITURE
        )
    if (
        tag == "article"
        or role == "article"
        or attributes.get("itemprop") == "articleBody"
    ):
        return ARTICLE
    return (
        max(parent_zone, MAIN)
        if any(_MAIN_NAME.fullmatch(name.lower()) for name in names)
        else parent_zone
    )
