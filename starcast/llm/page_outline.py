"""Parsing of an HTML page into a tree of containers and a list of text blocks."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Node roles inferred from the markup alone. FURNITURE marks boilerplate.
FURNITURE, PLAIN, ARTICLE = -1, 0, 1

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_CONTAINER_TAGS = _BOILERPLATE_TAGS.union(
    "article center details div dl fieldset figure form main ol section table ul".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _CONTAINER_TAGS.union(
    _HEADING_TAGS,
    "address blockquote br caption dd dt figcaption hr li p pre summary td th tr".split(),
)
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th tr".split())
# Tokens in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer header masthead menu nav "
    "navbar navigation newsletter notice pagination popup promo related replies search share "
    "sidebar social sponsor sponsored subscribe".split()
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none")
_MARKUP_PATTERN = re.compile("<[A-Za-z/!?]")
_OVERSIZED_CHARREF_PATTERN = re.compile("&#[0-9]{100,};?")


@dataclass
class Node:
    """A container element.

    ``label`` combines its tag, its class, id and role tokens, and its position among the siblings
    that have the same tag and tokens.
    """

    parent: int
    label: str
    role: int = PLAIN
    style: list[str] = field(default_factory=list)
    n_chars: int = 0
    may_wrap_article: bool = False
    has_headline: bool = False


def parse_outline(html: str) -> tuple[list[Node], list[tuple[int, str]]]:
    """Return the containers, parents first, and the text blocks with their container's index.

    Character references are decoded, and whitespace within a block is collapsed to single spaces.
    An unterminated tag or comment at the end of the page is discarded.
    """
    parser = _OutlineParser()
    parser.feed(_OVERSIZED_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html))
    if not _MARKUP_PATTERN.match(parser.rawdata):
        parser.close()
    parser.end_block()
    _resolve_roles(parser.nodes)
    return parser.nodes, parser.blocks


class _OutlineParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.nodes, self.blocks = [Node(-1, "")], []
        # Stack of open elements, each with the node that receives its text, or None to ignore it.
        self._open: list[tuple[str, int | None]] = [("", 0)]
        self._n_open = Counter()
        self._n_alike = Counter()
        self._text = []

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            innermost = self._open[-1][0]
            if (
                innermost == "p"
                and tag != "br"
                or innermost == tag in _IMPLICITLY_CLOSED_TAGS
            ):
                self.handle_endtag(innermost)
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        node, tokens = self._open[-1][1], _class_and_id_tokens(attrs) if attrs else []
        if self._n_open["article"]:
            tokens = [token for token in tokens if token != "header"]
        # Ignore boilerplate keywords on headings, whose ids repeat their text, and inside <pre>,
        # where syntax highlighting uses classes such as "comment".
        has_keyword = not _BOILERPLATE_KEYWORDS.isdisjoint(tokens)
        has_keyword = (
            has_keyword and tag not in _HEADING_TAGS and not self._n_open["pre"]
        )
        if (
            node is None
            or tag in _NON_TEXT_TAGS
            or _is_hidden(attrs)
            or has_keyword
            and tag not in _BLOCK_TAGS
        ):
            node = None
        elif tag in _CONTAINER_TAGS or tokens and tag in _BLOCK_TAGS:
            node = self._add_node(node, tag, tokens, has_keyword)
        elif tag not in _BLOCK_TAGS:
            return
        if tag == "h1" and node is not None:
            self.nodes[node].has_headline = True
        self._open.append((tag, node))
        self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        n_open = self._n_open[tag]
        while n_open and self._n_open[tag] == n_open:
            self._n_open[self._open.pop()[0]] -= 1

    def handle_data(self, data: str) -> None:
        if (node := self._open[-1][1]) is not None:
            self._text.append((node, data))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the inherited method raises on unknown keywords."""
        return self.parse_bogus_comment(i)

    def end_block(self) -> None:
        if self._text:
            node = self._text[0][0]
            text = " ".join("".join(d for _, d in self._text).split())
            self._text = []
            if text:
                self.blocks.append((node, text))
                self.nodes[node].n_chars += len(text)

    def _add_node(
        self, parent: int, tag: str, tokens: list[str], has_keyword: bool
    ) -> int:
        label = " ".join([tag, *tokens])
        self.nodes[parent].style.append(label)
        self._n_alike[parent, label] += 1
        node = Node(parent, f"{label} {self._n_alike[parent, label]}")
        if tag in _BOILERPLATE_TAGS and not (
            tag == "header" and self._n_open["article"]
        ):
            node.role = FURNITURE
        elif has_keyword or tag == "form":
            node.role, node.may_wrap_article = FURNITURE, True
        elif tag in ("article", "main"):
            node.role = ARTICLE
        self.nodes.append(node)
        return len(self.nodes) - 1


def _class_and_id_tokens(attrs: list) -> list[str]:
    values = (value for key, value in attrs if value and key in ("class", "id", "role"))
    return re.findall("[a-z]+", " ".join(values).lower())


def _is_hidden(attrs: list) -> bool:
    return any(
        k == "hidden" or k == "style" and _HIDDEN_STYLE_PATTERN.search(v or "")
        for k, v in attrs
    )


def _resolve_roles(nodes: list[Node]) -> None:
    """Mark descendants of boilerplate, and nodes outside the article (if any), as boilerplate."""
    for node in nodes[:0:-1]:
        nodes[node.parent].n_chars += node.n_chars
        nodes[node.parent].has_headline |= node.has_headline
    if ARTICLE not in (roles := _inherited_roles(nodes)):
        # A form, or an element with a class such as "has-sidebar", may wrap the whole article.
        for node in nodes:
            if (
                node.may_wrap_article
                and node.has_headline
                and 2 * node.n_chars > nodes[0].n_chars
            ):
                node.role = PLAIN
        roles = _inherited_roles(nodes)
    min_role = ARTICLE if ARTICLE in roles else PLAIN
    for node, role in zip(nodes, roles):
        if role < min_role:
            node.role = FURNITURE


def _inherited_roles(nodes: list[Node]) -> list[int]:
    roles = [PLAIN]
    for node in nodes[1:]:
        parent_role = roles[node.parent]
        roles.append(
            FURNITURE
            if FURNITURE in (parent_role, node.role)
            else max(parent_role, node.role)
        )
    return roles
