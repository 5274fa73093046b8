"""Parse a page into an outline: its DOM tree reduced to block elements and their text.

Elements that the markup identifies as non-article content are dropped during parsing.
"""

import re
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

TEXT = "#text"

# Standard HTML tags, grouped by how the parser handles them.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | {
    TEXT,
    *"p pre blockquote ul ol li dl dt dd figure figcaption".split(),
}
_BLOCK_TAGS = PROSE_TAGS | set(
    "address article aside caption center details dialog div fieldset footer form header hgroup"
    " main menu nav section summary table tbody td tfoot th thead tr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLIED_TAGS = frozenset(("html", "head", "body"))
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea"
    " title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())

# Start tag -> (tags to close, scope boundaries). The nearest open match in scope is closed.
_AUTO_CLOSE_RULES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"table"})),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, _BLOCK_TAGS),
}

# ARIA roles and class or id tokens that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert alertdialog banner breadcrumb"
    " breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright"
    " dialog foot footer gdpr header masthead menu menubar modal nav navbar navigation newsletter"
    " notice pagination popup promo related replies reply search share sidebar signup social"
    " sponsor sponsored subscribe toolbar topbar".split()
)
# Names like "has-sidebar" or "tag-cookies" describe an article or its layout, not boilerplate.
_LAYOUT_WORDS = frozenset(("category", "has", "no", "tag", "with", "without"))
_ARTICLE_WORDS = frozenset(("article", "entry", "post", "story"))

# Some sites wrap the whole page in a form, or in a column with a name like "content-sidebar-wrap".
_CONTAINER_WORDS = frozenset(("form", "sidebar"))
_MIN_WRAPPED_ARTICLE_CHARS = 200

# Matches comment section headings in English, Spanish, Portuguese, French and German.
_COMMENTS_HEADING = re.compile(
    r"[\W\d]*(leave a (comment|reply)|(readers?'? |user )?(comments?|replies|responses)"
    r"|coment[aá]rios?|commentaires?|kommentare?)[\W\d]*",
    re.IGNORECASE,
)

_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_MARKUP_START = re.compile(r"<[A-Za-z/!?]")
_NAME_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# As in browsers, elements nested deeper than this become siblings. No text is lost.
_MAX_DEPTH = 128


class Node(NamedTuple):
    """An element with ``children``, or a run of similar siblings with one text block each."""

    tag: str
    names: str
    # (text, number of non-link characters) for each block.
    blocks: list[tuple[str, int]]
    children: list["Node"]

    @classmethod
    def from_lists(cls, encoded: list) -> "Node":
        """Rebuild a tree from the nested lists produced by a JSON round trip."""
        tag, names, blocks, children = encoded
        return cls(tag, names, blocks, [cls.from_lists(child) for child in children])

    def holds(self, tag: str) -> bool:
        return self.tag == tag or any(child.holds(tag) for child in self.children)

    def all_blocks(self) -> list[tuple[str, int]]:
        return self.blocks or [
            block for child in self.children for block in child.all_blocks()
        ]

    def plain_chars(self) -> int:
        return sum(num_chars for _, num_chars in self.all_blocks())


def parse_outline(html: str) -> Node:
    """Parse any string into an outline, decoding HTML entities and normalizing whitespace."""
    builder = _OutlineBuilder()
    builder.feed(html)
    return builder.finish()


@dataclass
class _OpenElement:
    tag: str
    # The element's own node if it is a block, otherwise the enclosing block's node.
    node: Node
    is_hidden: bool = False
    is_link: bool = False
    is_furniture: bool = False
    in_article: bool = False


class _OutlineBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.stack = [_OpenElement("", Node("body", "", [], []))]
        # Buffered text of the current block and its number of link characters.
        self.pending: list[str] = []
        self.linked = 0
        # Pruned boilerplate nodes that may wrap the article, kept as a fallback.
        self.frames: list[Node] = []

    def finish(self) -> Node:
        # Drop unterminated markup as browsers do. The base class would retry it in quadratic time.
        if not _MARKUP_START.match(self.rawdata):
            self.close()
        self._close_from(1)
        self._end_block()
        body = self.stack[0].node
        if self.frames and not any(map(body.holds, ("article", "main"))):
            largest = max(self.frames, key=Node.plain_chars)
            if largest.plain_chars() > body.plain_chars():
                body.children.append(largest)
        return body

    def parse_marked_section(self, offset: int, report: int = 1) -> int:
        """Skip ``<![...]>`` as browsers do. The base class fails on unknown section types."""
        return self.parse_bogus_comment(offset, report)

    def handle_data(self, data: str) -> None:
        if not self.stack[-1].is_hidden:
            self.pending.append(data)
            self.linked += len(data) * self.stack[-1].is_link

    def handle_starttag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        if tag in _VOID_TAGS or tag in _IMPLIED_TAGS:
            if tag in ("br", "hr") and not self.stack[-1].is_hidden:
                self._end_block()
            return
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self._close_nearest({"p", *HEADING_TAGS}, _NON_TEXT_TAGS)
        if tag in _AUTO_CLOSE_RULES:
            self._close_nearest(*_AUTO_CLOSE_RULES[tag])
        if len(self.stack) > _MAX_DEPTH:
            self._close_from(_MAX_DEPTH)

        parent = self.stack[-1]
        attr_map = {name: value or "" for name, value in attributes}
        names = " ".join(
            attr_map.get(name, "") for name in ("class", "id", "role")
        ).split()
        name_tokens = [
            [token.lower() for token in _NAME_TOKEN.findall(name)] for name in names
        ]
        is_boilerplate = tag not in ("article", "main") and _is_boilerplate(
            tag, name_tokens
        )
        is_hidden = (
            parent.is_hidden
            or _is_hidden(tag, attr_map)
            or (is_boilerplate and not is_block)
        )
        if is_block and not parent.is_hidden:
            self._end_block()
        label = " ".join("-".join(tokens) for tokens in name_tokens[:1])
        node = Node(tag, label, [], []) if is_block and not is_hidden else parent.node
        is_link = parent.is_link or (tag == "a" and "href" in attr_map)
        in_article = parent.in_article or tag in ("article", "main")
        self.stack.append(
            _OpenElement(tag, node, is_hidden, is_link, is_boilerplate, in_article)
        )

    def handle_endtag(self, tag: str) -> None:
        closes_blocks = tag in _BLOCK_TAGS or tag in _NON_TEXT_TAGS
        boundary_tags = set() if closes_blocks else _BLOCK_TAGS
        self._close_nearest(
            HEADING_TAGS if tag in HEADING_TAGS else {tag}, boundary_tags
        )

    def _close_nearest(self, tags: set[str], boundary_tags: set[str]) -> None:
        for depth in range(len(self.stack) - 1, 0, -1):
            if self.stack[depth].tag in tags:
                self._close_from(depth)
                return
            if self.stack[depth].tag in boundary_tags:
                return

    def _close_from(self, depth: int) -> None:
        while len(self.stack) > depth:
            if self.stack[-1].node is self.stack[-2].node:
                self.stack.pop()
                continue
            self._end_block()
            element = self.stack.pop()
            for node in (content_nodes := _prune_boilerplate(element)):
                self._attach(node)
            if not content_nodes and _may_wrap_article(element.node):
                self.frames.append(element.node)

    def _end_block(self) -> None:
        if text := " ".join("".join(self.pending).split()):
            self._attach(Node(TEXT, "", [(text, max(len(text) - self.linked, 0))], []))
        self.pending, self.linked = [], 0

    def _attach(self, node: Node) -> None:
        if len(node.children) == 1 and node.children[0].tag == TEXT:
            node = Node(node.tag, node.names, node.children[0].blocks, [])
        siblings = self.stack[-1].node.children
        if (
            node.blocks
            and siblings
            and siblings[-1].blocks
            and siblings[-1][:2] == node[:2]
        ):
            siblings[-1].blocks.extend(node.blocks)
        elif node.blocks or node.children:
            siblings.append(node)


def _is_hidden(tag: str, attributes: dict[str, str]) -> bool:
    return (
        tag in _NON_TEXT_TAGS
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
    )


def _is_boilerplate(tag: str, name_tokens: list[list[str]]) -> bool:
    return tag in _BOILERPLATE_TAGS or (
        tag not in HEADING_TAGS
        and any(
            _BOILERPLATE_WORDS & set(tokens) and _LAYOUT_WORDS.isdisjoint(tokens)
            for tokens in name_tokens
        )
    )


def _prune_boilerplate(element: _OpenElement) -> list[Node]:
    """Drop boilerplate unless it wraps the whole article. Keep the headings of an article header."""
    node = element.node
    if _is_comment_thread(node):
        return []
    if (
        not element.is_furniture
        or node.holds("main")
        or all(map(node.holds, ("article", "h1")))
    ):
        return [node]
    tokens = {node.tag, *node.names.split("-")}
    is_article_header = "header" in tokens and (
        element.in_article or tokens & _ARTICLE_WORDS
    )
    return _find_headings(node) if is_article_header else []


def _is_comment_thread(node: Node) -> bool:
    """Return whether the node has a comments heading followed by containers or lists, not prose."""
    if not node.children or node.children[0].tag not in HEADING_TAGS:
        return False
    heading, *entries = node.children
    return (
        bool(_COMMENTS_HEADING.fullmatch(heading.all_blocks()[0][0]))
        and not any(entry.tag in (TEXT, "p", "pre") for entry in entries)
        and not node.holds("h1")
    )


def _may_wrap_article(node: Node) -> bool:
    return (
        not _CONTAINER_WORDS.isdisjoint({node.tag, *node.names.split("-")})
        and node.holds("h1")
        and node.plain_chars() >= _MIN_WRAPPED_ARTICLE_CHARS
    )


def _find_headings(node: Node) -> list[Node]:
    if node.tag in HEADING_TAGS:
        return [node]
    return [heading for child in node.children for heading in _find_headings(child)]
