"""Parse an HTML page into text blocks and the hashes of the element subtrees that contain them."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

import xxhash

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q s samp small span strike strong "
    "sub sup time tt u var wbr script style".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements with optional end tags, mapped to the start tags that close them. Any block element closes a paragraph.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}
IMPLICITLY_CLOSED_BY |= {"tr": {"tr"}, "option": {"option"}}
# Boilerplate is identified by tag, by ARIA role, or by a token in the class or id.
BOILERPLATE_TAGS = frozenset(
    "title script style noscript template svg canvas iframe object audio video nav menu aside footer dialog form "
    "button select textarea".split()
)
BOILERPLATE_ROLES = frozenset(
    "navigation banner contentinfo complementary search form dialog alertdialog alert menu menubar".split()
)
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies consent gdpr notice "
    "popup modal newsletter subscribe signup nav navbar navigation menu breadcrumb breadcrumbs pagination masthead "
    "footer sidebar widget related share sharing social comment comments replies disqus".split()
)
# Class names that describe the layout or the topic, as in "has-sidebar" or "tag-cookies".
MODIFIER_CLASS_PATTERN = re.compile(r"(?<![A-Za-z])(?:has|with|no|tag|category)[-_]\S*")
ANYWHERE, IN_MAIN, IN_ARTICLE = range(3)


class Subtree(NamedTuple):
    """An element spanning blocks ``first`` to ``last``, inclusive. Its hash covers tags and text, but not attributes.

    If the page has no article markup, the element whose own paragraphs contain the most text is treated as the article.
    """

    hash: int
    first: int
    last: int
    in_article: bool


class Outline(NamedTuple):
    blocks: list[str]
    subtrees: list[Subtree]


def outline(html: str) -> Outline:
    """Extract the text blocks not marked up as boilerplate, restricted to the article or main region if present."""
    parser = _OutlineParser()
    # The standard library parser rejects unknown marked sections, which browsers treat as comments.
    parser.feed(html.replace("<![", "<!_["))
    parser.close()
    region = max(parser.regions, default=ANYWHERE)
    offsets = [0]
    for block_region in parser.regions:
        offsets.append(offsets[-1] + (block_region == region))
    elements = [
        element
        for element in parser.closed
        if offsets[element.first_block] < offsets[element.end_block]
    ]
    body = max(elements, key=lambda element: element.paragraph_chars, default=None)
    subtrees = [
        Subtree(
            int.from_bytes(element.digest.digest(), signed=True),
            offsets[element.first_block],
            offsets[element.end_block] - 1,
            region == IN_ARTICLE
            or body.first_block
            <= element.first_block
            < element.end_block
            <= body.end_block,
        )
        for element in elements
    ]
    return Outline(
        [
            block
            for block, block_region in zip(parser.blocks, parser.regions)
            if block_region == region
        ],
        subtrees,
    )


@dataclass
class _Element:
    tag: str
    first_block: int = 0
    region: int = ANYWHERE
    is_furniture: bool = False
    in_header: bool = False
    in_heading: bool = False
    in_link: bool = False
    block_tag: str = ""
    end_block: int = 0
    paragraph_chars: int = 0
    digest: xxhash.xxh64 = field(default_factory=xxhash.xxh64)


class _OutlineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[str] = []
        self.regions: list[int] = []
        self.closed: list[_Element] = []
        self._open = [_Element("")]
        self._open_tags: Counter[str] = Counter()
        self._pending: list[str] = []
        self._has_plain_text = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            return self.handle_data(" ")
        if tag not in INLINE_TAGS:
            self._end_block()
            while (
                block_tag := self._open[-1].block_tag
            ) == "p" or tag in IMPLICITLY_CLOSED_BY.get(block_tag, ()):
                self.handle_endtag(block_tag)
        if tag not in VOID_TAGS:
            self._open.append(self._child(self._open[-1], tag, dict(attrs)))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._close_innermost() != tag:
                pass
        elif tag not in INLINE_TAGS:
            self._end_block()

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.is_furniture and (element.in_heading or not element.in_header):
            self._pending.append(data)
            self._has_plain_text = (
                self._has_plain_text
                or not element.in_link
                and any(map(str.isalnum, data))
            )

    def close(self) -> None:
        super().close()
        while self._open:
            self._close_innermost()

    def _child(
        self, parent: _Element, tag: str, attrs: dict[str, str | None]
    ) -> _Element:
        role = attrs.get("role")
        tokens = (
            _tokenize_class_and_id(attrs)
            if tag not in ("html", "body", "main")
            else set()
        )
        is_article = tag == "article" or attrs.get("itemprop") == "articleBody"
        is_main = "main" in (tag, role)
        region = max(
            parent.region,
            IN_ARTICLE if is_article else IN_MAIN if is_main else ANYWHERE,
        )
        is_header = tag == "header" or "header" in tokens
        is_hidden = "hidden" in attrs or "display:none" in (
            attrs.get("style") or ""
        ).replace(" ", "")
        is_boilerplate = (
            tag in BOILERPLATE_TAGS
            or role in BOILERPLATE_ROLES
            or not BOILERPLATE_NAMES.isdisjoint(tokens)
        )
        is_site_header = is_header and region == ANYWHERE
        is_comment = tag == "article" and self._open_tags[tag] > 0
        return _Element(
            tag,
            len(self.blocks),
            region,
            is_furniture=(parent.is_furniture and not is_main)
            or is_hidden
            or is_boilerplate
            or is_site_header
            or is_comment,
            in_header=parent.in_header or is_header,
            in_heading=parent.in_heading or tag in HEADING_TAGS,
            in_link=parent.in_link or (tag == "a" and "href" in attrs),
            block_tag=parent.block_tag if tag in INLINE_TAGS else tag,
            digest=parent.digest if tag in INLINE_TAGS else xxhash.xxh64(tag.encode()),
        )

    def _end_block(self) -> None:
        """Flush the buffered text as a block. Link-only blocks outside an article are dropped as navigation."""
        element = self._open[-1]
        text = " ".join("".join(self._pending).split())
        if text and (self._has_plain_text or element.region == IN_ARTICLE):
            self.blocks.append(text)
            self.regions.append(element.region)
            element.digest.update(text.encode())
        self._pending, self._has_plain_text = [], False

    def _close_innermost(self) -> str:
        if self._open[-1].tag in INLINE_TAGS:
            element = self._open.pop()
        else:
            self._end_block()
            element = self._open.pop()
            element.end_block = len(self.blocks)
            if element.first_block < element.end_block:
                self._hand_up(element)
        self._open_tags[element.tag] -= 1
        return element.tag

    def _hand_up(self, element: _Element) -> None:
        """Record a closed element and propagate its hash and paragraph length to its parent.

        Text directly inside a ``div`` may be one paragraph of its parent or a whole article, so it counts towards both.
        """
        is_leaf = not self.closed or self.closed[-1].first_block < element.first_block
        n_chars = sum(map(len, self.blocks[element.first_block :])) if is_leaf else 0
        self.closed.append(element)
        if element.tag != "p":
            element.paragraph_chars += n_chars
            n_chars //= 2
        for parent in self._open[-1:]:
            parent.digest.update(element.digest.digest())
            parent.paragraph_chars += n_chars


def _tokenize_class_and_id(attrs: dict[str, str | None]) -> set[str]:
    """Split an element's class and id into lowercase tokens, ignoring modifier classes."""
    if not attrs:
        return set()
    names = MODIFIER_CLASS_PATTERN.sub(
        "", f"{attrs.get('class') or ''} {attrs.get('id') or ''}"
    )
    return {token.lower() for token in re.findall(r"[A-Z]?[a-z0-9]+|[A-Z]+", names)}
