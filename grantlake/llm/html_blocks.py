"""Parse HTML into leaf blocks and extract features that separate main text from boilerplate."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

# Block-level elements, void elements, and elements whose content is never rendered as text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote button caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr label legend li main menu "
    "nav ol p pre section summary table td th tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_NON_RENDERED_TAGS = frozenset(
    "audio canvas datalist iframe noembed noframes noscript object script select style svg "
    "template textarea title video".split()
)

# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Keywords in tag names and attribute values that commonly identify each page part.
PAGE_PART_KEYWORDS = {
    "article": "article main content post entry story prose",
    "menu": "nav navbar navigation topnav subnav menu mainmenu menubar breadcrumb breadcrumbs "
    "crumbs pagination pager toolbar",
    "header": "header masthead topbar branding logo",
    "footer": "footer foot contentinfo colophon copyright legal imprint",
    "sidebar": "aside sidebar side rail complementary widget widgets related recommended popular "
    "trending share sharing social",
    "notice": "notice notification cookie cookies cookiebar consent gdpr alert dialog modal popup "
    "overlay disclaimer",
    "advert": "ad ads adv advert adverts advertisement advertising adbox adslot sponsor sponsored "
    "promo promotion banner adsbygoogle",
    "form": "form button label newsletter subscribe signup login search",
    "comments": "comment comments commentlist reply replies respond responses discussion feedback "
    "disqus",
}
_PAGE_PART_BY_KEYWORD = {
    keyword: part
    for part, keywords in PAGE_PART_KEYWORDS.items()
    for keyword in keywords.split()
}
_BOILERPLATE_FEATURES = frozenset(
    f"part={part}" for part in PAGE_PART_KEYWORDS if part != "article"
)
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop", "aria-label")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_CONTAINER_TAGS = frozenset(
    "article aside div footer form header main nav section td".split()
)
_ARTICLE_TAGS = ("article", "main")

# Cap the characters a boilerplate element contributes, so long comment threads don't dominate.
_BOILERPLATE_PROSE_THRESHOLD = 100


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element, with the page parts its markup matches and its non-link text length."""

    tag: str
    parent: "Element | None"
    parts: frozenset[str] = frozenset()
    shown: bool = True
    first_block: int = 0
    prose: int = 0
    blocks: int = 0
    holds_article: bool = False
    ancestry: frozenset[str] = frozenset()
    container: "Element | None" = None


@dataclass(slots=True)
class Block:
    """A contiguous run of text between block-level tags."""

    text: str
    link_share: float
    element: Element


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return the blocks in document order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    _annotate_ancestry(parser.elements)
    return parser.blocks


def extract_block_features(
    blocks: list[Block],
) -> list[tuple[frozenset[str], tuple[str, ...]]]:
    """Return each block's ancestor features, paired with its own text and position features."""
    prose_lengths = Counter()
    for block in blocks:
        if not _is_in_boilerplate(block.element):
            prose_lengths[block.element.container] += len(block.text) * (
                1 - block.link_share
            )
    total_prose = sum(prose_lengths.values()) or 1
    top_container = max(prose_lengths, key=prose_lengths.get, default=None)
    h1_indices = [
        index for index, block in enumerate(blocks) if block.element.tag == "h1"
    ]
    headline_index = max(
        reversed(h1_indices),
        key=lambda i: _rank_heading(blocks[i].element),
        default=None,
    )
    headline_container = (
        None if headline_index is None else blocks[headline_index].element.container
    )
    has_subtree = (
        headline_container is not None and headline_container.parent is not None
    )
    subtree = (
        range(
            headline_container.first_block,
            headline_container.first_block + headline_container.blocks,
        )
        if has_subtree
        else ()
    )
    in_article = [is_in_marked_article(block.element) for block in blocks]
    has_marked_article = in_article[headline_index] if h1_indices else any(in_article)

    def featurize(index: int, block: Block) -> tuple[str, ...]:
        text = block.text
        container = block.element.container
        return (
            f"tag={block.element.tag}",
            f"length={min(len(text).bit_length(), 10)}",
            f"links={round(3 * block.link_share)}",
            f"sentence={text[-1] in '.!?…。'}",
            f"copyright={'©' in text}",
            f"share={int(5 * prose_lengths[container] / total_prose)}",
            f"richest={container is top_container}",
            f"headed={container is headline_container if h1_indices else None}",
            f"under_headline={index in subtree if subtree else None}",
            f"marked={in_article[index] if has_marked_article else None}",
            f"furniture={_is_in_boilerplate(block.element)}",
            f"above_headline={index < headline_index if h1_indices else None}",
        )

    return [
        (block.element.ancestry, featurize(index, block))
        for index, block in enumerate(blocks)
    ]


def is_in_marked_article(element: Element) -> bool:
    """Return whether an element is inside article markup and outside any boilerplate."""
    return "part=article" in element.ancestry and not _is_in_boilerplate(element)


def _is_in_boilerplate(element: Element) -> bool:
    return not _BOILERPLATE_FEATURES.isdisjoint(element.ancestry)


def _rank_heading(heading: Element) -> tuple[bool, int]:
    """Return a sort key that ranks the article's headline above the site name."""
    return "part=article" in heading.ancestry, heading.container.prose


def _annotate_ancestry(elements: list[Element]) -> None:
    """Set each element's container and the tag and page-part features of all its ancestors."""
    for element in reversed(elements[1:]):
        is_boilerplate = element.parts - {"article"} and not element.holds_article
        element.parent.prose += (
            min(element.prose, _BOILERPLATE_PROSE_THRESHOLD)
            if is_boilerplate
            else element.prose
        )
        element.parent.blocks += element.blocks
        element.parent.holds_article |= element.holds_article
    root = elements[0].container = elements[0]
    for element in elements[1:]:
        parent = element.parent
        element.ancestry, element.container = parent.ancestry, parent.container
        if element.tag in _CONTAINER_TAGS and (element.blocks > 1 or element.parts):
            element.container = element
        # A wrapper around the whole article is not boilerplate, even if named "sidebar" or "form".
        if element.holds_article and 2 * element.prose > root.prose:
            is_article = "article" in element.parts or element.tag in _ARTICLE_TAGS
            features = {"part=article"} if is_article else set()
        else:
            features = {f"part={part}" for part in element.parts}
            if element.tag in _BLOCK_TAGS:
                features.add(f"in={element.tag}")
        element.ancestry |= features


@lru_cache(maxsize=1 << 12)
def _match_page_parts(names: str) -> frozenset[str]:
    """Return the page parts matched by keywords in an element's tag name and attribute values."""
    parts = frozenset(
        filter(
            None,
            map(
                _PAGE_PART_BY_KEYWORD.get,
                map(str.lower, _NAME_TOKEN_PATTERN.findall(names)),
            ),
        )
    )
    # Boilerplate keywords take precedence: "main-menu" is a menu and "post-comments" is comments.
    return parts - {"article"} if len(parts) > 1 else parts


def _is_block(tag: str) -> bool:
    """Return whether a tag is block-level, including page-part tags like ``<comment-list>``."""
    return tag in _BLOCK_TAGS or ("-" in tag and bool(_match_page_parts(tag)))


class _BlockParser(HTMLParser):
    """HTML parser that collects text blocks and tolerates malformed markup."""

    def __init__(self):
        super().__init__()
        self.elements = [Element("body", None)]
        self.blocks: list[Block] = []
        self._current = self.elements[0]
        self._open = Counter()
        self._link_parent: Element | None = None
        self._pieces: list[str] = []
        self._owner, self._owned = self._current, 0
        self._link_length = self._longest_in_article = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: value or "" for name, value in attrs}
        if is_block := _is_block(tag):
            self._end_block()
            if self._open["p"] and self._current.shown:
                self._close("p")
            while (
                self._current.tag == "p"
                or self._current.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._close(self._current.tag)
        elif tag == "a":
            self._link_parent = self._current if "href" in attributes else None
        elif tag == "br":
            self._pieces.append(" ")
        if tag in _VOID_TAGS or tag in ("html", "body"):
            return
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style", "")
        )
        is_visible = not is_hidden and tag not in _NON_RENDERED_TAGS
        parts = _match_page_parts(
            " ".join([tag, *filter(None, map(attributes.get, _NAMING_ATTRIBUTES))])
        )
        if tag == "article" and not self._open[tag]:
            self._longest_in_article = 0
        elif (
            tag == "article" and self._longest_in_article > _BOILERPLATE_PROSE_THRESHOLD
        ):
            # The HTML standard marks up comments as nested articles after the outer article's text.
            parts = frozenset({"comments"})
        if is_block or parts - {"article"} or not is_visible or self._open[tag]:
            self._begin(tag, parts, is_visible and self._current.shown)

    def handle_endtag(self, tag: str) -> None:
        if _is_block(tag):
            self._end_block()
        elif tag == "a":
            self._link_parent = None
        if self._open[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if self._current.shown:
            self._pieces.append(data)
            self._link_length += len(data) if self._link_parent else 0
            # Assign the block to the element with the longest text node, not to a trailing badge.
            if (length := len(data.strip())) > self._owned:
                self._owner, self._owned = self._current, length

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...]>`` as browsers do, since the base class may raise on it."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_block()

    def _begin(self, tag: str, parts: frozenset[str], is_visible: bool) -> None:
        self._current = Element(tag, self._current, parts, is_visible, len(self.blocks))
        self._current.holds_article = tag in ("h1", "main")
        self.elements.append(self._current)
        self._open[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with its open descendants."""
        closed_tag = None
        while closed_tag != tag:
            if self._current is self._link_parent:
                self._link_parent = None
            closed_tag, self._current = self._current.tag, self._current.parent
            self._open[closed_tag] -= 1

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            link_length = min(self._link_length, len(text))
            self.blocks.append(Block(text, link_length / len(text), self._owner))
            self._owner.prose += len(text) - link_length
            self._owner.blocks += 1
            self._longest_in_article = max(self._longest_in_article, len(text))
        self._pieces, self._link_length, self._owned = [], 0, 0
