"""Parse web pages into DOM trees of block elements, with visible text runs as leaves."""

import re
from collections import Counter
from collections.abc import Iterable
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np

# HTML tags grouped by how they are rendered and by their typical content.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table td th tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_RENDERED_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg template textarea "
    "title video".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTROL_TAGS = frozenset("button input select textarea".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_CONTENT_TAGS = frozenset(("article", "main"))

# Open elements that each start tag implicitly closes. In addition, every block start tag closes an open <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

CONTAINER, CELL, ITEM, PARAGRAPH, HEADING, TITLE = range(6)
_KIND_BY_TAG = {
    **dict.fromkeys(("td", "th"), CELL),
    **dict.fromkeys(("li", "dt", "dd"), ITEM),
    **dict.fromkeys(("p", "pre", "blockquote", "figcaption", "caption"), PARAGRAPH),
    **dict.fromkeys(("h2", "h3", "h4", "h5", "h6"), HEADING),
    "h1": TITLE,
}

# Keywords in class, id and role attributes that indicate boilerplate or main content.
BOILERPLATE_WORDS = {
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination",
    "header": "header logo masthead topbar",
    "footer": "colophon contentinfo copyright foot footer legal",
    "sidebar": "aside complementary popular rail recommended related side sidebar trending widget",
    "notice": "alert banner consent cookie cookies dialog disclaimer gdpr modal notice overlay popup",
    "advert": "ad ads adsbygoogle advert advertisement advertising promo promoted sponsor sponsored",
    "form": "form login newsletter search signup subscribe",
    "comments": "comment comments discussion disqus replies reply respond responses",
    "byline": "byline meta share sharing social tags",
}
CONTENT_WORDS = "article content entry main post story"

_BOILERPLATE_WORD_SET = frozenset(" ".join(BOILERPLATE_WORDS.values()).split())
_CONTENT_WORD_SET = frozenset(CONTENT_WORDS.split())
_ATTRIBUTE_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Truncates long numeric character references: int() rejects thousands of digits, and eight already exceed the
# maximum code point.
_LONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class DomNodes(NamedTuple):
    """Columnar DOM nodes for a batch of pages, in document order. Each page's root is its own parent.

    ``look`` is an ID shared by nodes with the same tag and class, ``furniture`` flags boilerplate, and ``stops``
    counts periods and commas. Counts are per node and exclude descendants.
    """

    parent: np.ndarray
    depth: np.ndarray
    kind: np.ndarray
    look: np.ndarray
    furniture: np.ndarray
    content: np.ndarray
    chars: np.ndarray
    link_chars: np.ndarray
    stops: np.ndarray
    inline_tags: np.ndarray
    controls: np.ndarray


_INLINE_TAGS = DomNodes._fields.index("inline_tags")
_CONTROLS = DomNodes._fields.index("controls")


class _OpenElement(NamedTuple):
    """An entry on the stack of open elements, with the state that its text inherits."""

    tag: str
    node: int
    block_tag: str
    linked: bool = False
    unseen: bool = False
    aside: bool = False


def parse_pages(pages: Iterable[str]) -> tuple[DomNodes, list[str]]:
    """Parse HTML pages and return their nodes and each node's text. Only leaf nodes have text."""
    builder = _TreeBuilder()
    for html in pages:
        builder.add_page(html)
    return (
        DomNodes(
            *np.array(builder.nodes, np.int64).reshape(-1, len(DomNodes._fields)).T
        ),
        builder.texts,
    )


class _TreeBuilder(HTMLParser):
    """Lenient HTML parser that, like a browser, tolerates missing, implied and unmatched end tags."""

    def __init__(self):
        super().__init__()
        self.nodes, self.texts, self._looks = [], [], {}

    def add_page(self, html: str) -> None:
        self.reset()
        self._open, self._open_tags = [_OpenElement("", len(self.nodes), "")], Counter()
        self._run, self._link_chars, self._aside_chars = [], 0, 0
        self.nodes.append([len(self.nodes)] + [0] * (len(DomNodes._fields) - 1))
        self.texts.append("")
        # HTMLParser rejects most marked sections and misses the end of '<!-->'. Browsers treat both as comments.
        html = (
            html.removeprefix("\ufeff")
            .replace("<![", "<!_[")
            .replace("<!-->", "<!---->")
        )
        # An unterminated tag or comment consumes the rest of the page, as in a browser. Calling close() would retry
        # at every later '<', which takes quadratic time, so append a space to flush the trailing text instead.
        self.feed(_LONG_CHARREF_PATTERN.sub(r"&#\1", html) + " ")
        self._end_run()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            while self._open[-1].block_tag == "p" or self._open[
                -1
            ].block_tag in _IMPLIED_END_TAGS.get(tag, ()):
                if (
                    self._open[-1].unseen
                    and self._open[-1].tag != self._open[-1].block_tag
                ):
                    break
                self.handle_endtag(self._open[-1].block_tag)
        elif tag == self._open[-1].tag == "a":
            self.handle_endtag(tag)
        parent = self._open[-1]
        if not is_block:
            self.nodes[parent.node][
                _CONTROLS if tag in _CONTROL_TAGS else _INLINE_TAGS
            ] += 1
        if tag in _VOID_TAGS:
            if tag == "hr":
                self._end_run()
            elif tag == "br":
                self.handle_data(" ")
            return

        attributes = dict(attrs)
        attr_text = (
            " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
            if attrs
            else ""
        )
        attr_words = {
            word.lower() for word in _ATTRIBUTE_WORD_PATTERN.findall(attr_text)
        }
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS or not _BOILERPLATE_WORD_SET.isdisjoint(attr_words)
        )
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
        in_link = parent.linked or "href" in attributes
        is_invisible = parent.unseen or is_hidden or tag in _NON_RENDERED_TAGS
        if is_block:
            if not is_invisible:
                self._end_run()
            style_id = self._looks.setdefault(
                (tag, attributes.get("class")), len(self._looks) + 1
            )
            content_hint = 2 * (
                tag in _CONTENT_TAGS
            ) or not _CONTENT_WORD_SET.isdisjoint(attr_words)
            node_id = self._add_node(
                "",
                _KIND_BY_TAG.get(tag, CONTAINER),
                style_id,
                is_boilerplate,
                content_hint,
                0,
            )
            self._open.append(_OpenElement(tag, node_id, tag, in_link, is_invisible))
        else:
            in_boilerplate = parent.aside or (
                is_boilerplate and tag not in ("html", "body")
            )
            if (in_link, is_invisible, in_boilerplate) == (
                parent.linked,
                parent.unseen,
                parent.aside,
            ) and not self._open_tags[tag]:
                # Skip formatting-only elements so that their end tags cannot close blocks opened inside them.
                return
            self._open.append(
                _OpenElement(
                    tag,
                    parent.node,
                    parent.block_tag,
                    in_link,
                    is_invisible,
                    in_boilerplate,
                )
            )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        current, closed_tag = self._open[-1], None
        if tag in _HEADING_TAGS and current.block_tag in _HEADING_TAGS:
            tag = current.block_tag
        elif tag == "br":
            self.handle_data(" ")
        elif tag == "p" and not current.unseen:
            self._end_run()
        while closed_tag != tag and self._open_tags[tag]:
            closed_tag = self._open[-1].tag
            if closed_tag in _BLOCK_TAGS and not self._open[-1].unseen:
                self._end_run()
            self._open_tags[self._open.pop().tag] -= 1

    def handle_data(self, data: str) -> None:
        current = self._open[-1]
        if not current.unseen:
            self._run.append(data)
            self._link_chars += current.linked and len(data.strip())
            self._aside_chars += current.aside and len(data.strip())

    def _end_run(self) -> None:
        if text := " ".join("".join(self._run).split()):
            kind = _KIND_BY_TAG.get(self._open[-1].block_tag, CONTAINER)
            is_boilerplate = self._aside_chars > 0.9 * len(text)
            self._add_node(
                text, kind, 0, is_boilerplate, 0, min(self._link_chars, len(text))
            )
        self._run, self._link_chars, self._aside_chars = [], 0, 0

    def _add_node(
        self,
        text: str,
        kind: int,
        style_id: int,
        is_boilerplate: bool,
        content_hint: int,
        link_chars: int,
    ) -> int:
        parent_id = self._open[-1].node
        punct_count = text.count(".") + text.count(",")
        depth = self.nodes[parent_id][1] + 1
        self.nodes.append(
            [
                parent_id,
                depth,
                kind,
                style_id,
                is_boilerplate,
                content_hint,
                len(text),
                link_chars,
                punct_count,
                0,
                0,
            ]
        )
        self.texts.append(text)
        return len(self.nodes) - 1
