"""Parse a web page into leaf text blocks and extract features for classifying them."""

import bisect
import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

CONTENT = "content"

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt "
    "fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main "
    "menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# These start tags implicitly close the listed elements, in addition to any open paragraph.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags, ARIA roles and class/id keywords that identify each page region.
REGION_NAMES = {
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager",
    "header": "header masthead topbar banner",
    "footer": "footer foot contentinfo copyright colophon legal",
    "sidebar": "aside sidebar side complementary widget related recommended trending popular",
    "notice": "dialog alert alertdialog notice cookie cookies consent gdpr popup modal paywall",
    "advert": "ad ads advert adverts advertisement advertising sponsor sponsored promo",
    "form": "form button search login signup subscribe newsletter",
    "comments": "comment comments reply replies discussion responses",
    "extras": "share sharing social byline tags toolbar",
    CONTENT: "article main content post entry story",
}
_REGION_BY_NAME = {
    name: region for region, names in REGION_NAMES.items() for name in names.split()
}
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_STATE_CLASS = re.compile(r"(?<!\S)(?:has|with|no|tag|category)-\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERSIZED_CHAR_REF = re.compile("&#[0-9]{100,};?")
_WORD_COUNT_BINS = (2, 4, 8, 16, 32, 64)


@dataclass(slots=True, eq=False)
class Element:
    """A DOM node. ``box`` is the nearest block-level element, which may be the node itself."""

    tag: str
    parent: "Element | None" = None
    region: str | None = None
    unseen: bool = False
    box: "Element | None" = None
    chars: int = 0
    holds_title: bool = False


class Block(NamedTuple):
    """A run of visible text between two block boundaries."""

    text: str
    link_chars: int
    element: Element


class BlockContext(NamedTuple):
    """A block's enclosing tags and regions, and whether it is in the most text-dense container."""

    tags: frozenset[str] = frozenset()
    regions: frozenset[str] = frozenset()
    in_densest: bool = False


class Page(HTMLParser):
    """A parsed page, with ``blocks`` in document order and their contexts in ``lineages``."""

    def __init__(self, html: str) -> None:
        super().__init__()
        root = Element("root")
        root.box = root
        self.blocks: list[Block] = []
        self._elements, self._current = [root], root
        self._open: dict[str, list[Element]] = {"a": []}
        self._pieces: list[str] = []
        self._link_chars, self._holder = 0, None
        # HTMLParser can raise on "<![" and on oversized character references. Treat them as
        # browsers do: as a comment and a replacement character, respectively.
        self.feed(_OVERSIZED_CHAR_REF.sub("\ufffd", html.replace("<![", "<!-[")))
        # Flush any buffered text, but discard a truncated tag or comment.
        if not self.rawdata.startswith("<"):
            self.close()
        self._end_block()
        self.lineages = self._trace()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not (
            self._current.unseen and not self._current.box.unseen
        ):
            self._end_block()
            while (
                box := self._current.box
            ).tag == "p" or box.tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                self._close(box)
        if tag in _VOID_TAGS:
            if tag == "br":
                self.handle_data(" ")
            return
        parent, attributes = self._current, dict(attrs)
        hidden = (
            parent.unseen
            or tag in _NON_TEXT_TAGS
            or bool(attributes and _is_hidden(attributes))
        )
        self._current = element = Element(tag, parent, _region(tag, attributes), hidden)
        element.box = element if tag in _BLOCK_TAGS else parent.box
        self._elements.append(element)
        self._open.setdefault(tag, []).append(element)

    def handle_endtag(self, tag: str) -> None:
        if not self._open.get(tag):
            return
        element = self._open[tag][-1]
        if tag in _BLOCK_TAGS and not element.unseen:
            self._end_block()
        elif element.box is not self._current.box and not element.unseen:
            # An inline element that ends inside a later block leaves that block open.
            self._open[tag].pop()
            return
        self._close(element)

    def handle_data(self, data: str) -> None:
        if self._current.unseen:
            return
        self._pieces.append(data)
        if not data.isspace():
            self._link_chars += len(data) if self._open["a"] else 0
            is_single_element = self._holder in (None, self._current)
            self._holder = self._current if is_single_element else self._current.box

    def _close(self, element: Element) -> None:
        while self._current is not element.parent:
            tag_stack = self._open[self._current.tag]
            if tag_stack and tag_stack[-1] is self._current:
                tag_stack.pop()
            self._current = self._current.parent

    def _end_block(self) -> None:
        if self._holder and (text := " ".join("".join(self._pieces).split())):
            self.blocks.append(Block(text, self._link_chars, self._holder))
            self._holder.chars += len(text)
        self._pieces, self._link_chars, self._holder = [], 0, None

    def _trace(self) -> list[BlockContext]:
        """Compute the context of each block.

        An element containing the title and most of the text is treated as a page wrapper, so any
        boilerplate region label on it is ignored.
        """
        root, *elements = self._elements
        for element in reversed(elements):
            element.parent.chars += element.chars
            element.parent.holds_title |= element.holds_title or element.tag in (
                "h1",
                "main",
            )
        contexts = {root: (frozenset(), frozenset())}
        for element in elements:
            tags, regions = contexts[element.parent]
            is_wrapper = element.holds_title and 2 * element.chars > root.chars
            if element.region == CONTENT or (element.region and not is_wrapper):
                regions = regions | {element.region}
            contexts[element] = (
                tags | {element.tag} if element.box is element else tags,
                regions,
            )

        non_link_chars: Counter = Counter()
        for text, link_chars, element in self.blocks:
            if contexts[element][1] <= {CONTENT}:
                non_link_chars[element.box.parent or root] += len(text) - link_chars
        densest_subtree = {container for container, _ in non_link_chars.most_common(1)}
        for element in elements:
            if element.parent in densest_subtree:
                densest_subtree.add(element)
        return [
            BlockContext(*contexts[block.element], block.element in densest_subtree)
            for block in self.blocks
        ]


def block_features(page: Page, *, anonymous: bool = False) -> list[list[str]]:
    """Return the active feature names for each block.

    A feature's weight depends on the block's placement: whether it is in a labelled region and,
    if not, which other regions the page labels. Features are therefore crossed with placement.

    Args:
        anonymous: Ignore all region labels and the semantic tags that imply them.
    """
    region_sets = (
        set()
        if anonymous
        else {context.regions for context in page.lineages if context.regions}
    )
    default_placement = (
        "outside"
        if frozenset({CONTENT}) in region_sets
        else "left_over" if region_sets else "unnamed"
    )
    features, past_title = [], False
    for (text, link_chars, element), context in zip(
        page.blocks, page.lineages, strict=True
    ):
        regions = frozenset() if anonymous else context.regions
        tags = context.tags - _REGION_BY_NAME.keys() if anonymous else context.tags
        leaf = element.box.tag if element.box.tag in tags else "div"
        past_title = past_title or leaf == "h1"
        if regions - {CONTENT}:
            placement = "inset" if CONTENT in regions else "aside"
        else:
            placement = "inside" if regions else default_placement
        base_features = (
            f"leaf={leaf}",
            f"words={bisect.bisect(_WORD_COUNT_BINS, text.count(' ') + 1)}",
            f"links={min(3, 4 * link_chars // len(text))}",
            f"sentence={text[-1] in '.!?'}",
            f"copyright={'©' in text}",
            f"densest={context.in_densest}",
            f"densest={context.in_densest},title={leaf == 'h1'},page={default_placement}",
            f"past_title={past_title}",
        )
        features.append(
            [
                placement,
                *[f"{placement}:tag={tag}" for tag in tags],
                *[f"{placement}:region={region}" for region in regions],
                *[f"{placement}:{feature}" for feature in base_features],
            ]
        )
    return features


def _region(tag: str, attributes: dict[str, str | None]) -> str | None:
    """Infer an element's region. Boilerplate takes precedence over content (``post-comments``)."""
    if not attributes or tag in ("html", "body"):
        return _REGION_BY_NAME.get(tag)
    names = " ".join(attributes.get(name) or "" for name in ("role", "id", "class"))
    words = [tag, *map(str.lower, _NAME_WORD.findall(_STATE_CLASS.sub("", names)))]
    regions = [_REGION_BY_NAME[word] for word in words if word in _REGION_BY_NAME]
    return min(regions, key=lambda region: region == CONTENT, default=None)


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style") or "")
    )
