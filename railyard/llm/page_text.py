"""Main text of web pages by composite text density.

A page is read into a tree of its block elements.  Every node's density is its
characters per tag, where link text counts as tags' weight rather than as
text.  The subtree with the largest sum of child densities holds the article.
From there the choice widens upwards while the parent is denser than the body,
whose density menus and adverts pull down, so that an article in several
sections stays whole.  Right below the body, the parts beside the chosen one
join it if they hold more text than links.

Parts that name themselves as menus, headers, footers, sidebars, notices,
adverts, forms, scripts, styles or comments are left out of the text.  Names that
only tell about such a part (no-sidebar, has-banner, category-search) don't count,
and a form or named part that wraps most of the page with its headline stays.

Defined cases: a null or empty page, or one without text, gives an empty text;
unclosed, stray and misnested tags are read as browsers do in the common cases;
pages of any length are read whole; repeated rows give repeated results."""

from __future__ import annotations

import html as html_text
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from railyard.session import ship_package

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?:[!?]|/(?![a-zA-Z]))[^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|([^<]+|<(?![a-zA-Z/!?]))", re.S
)
ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr br".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe svg".split())
DROPPED = RAW | frozenset("head nav footer aside button select dialog menu object canvas".split())
# A start tag of the first kind ends an open element of the others.
CLOSES = {
    "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"),
    "option": ("option",),
}
SCOPES = frozenset("ul ol dl table body html".split())
# Words in class, id or role that name a part which is not the article.
BOILERPLATE = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu breadcrumb "
    "breadcrumbs sidebar complementary contentinfo footer masthead notice notices notification alert cookie cookies consent "
    "gdpr popup modal overlay newsletter subscribe subscription comment comments commentlist disqus respond replies share sharing "
    "social related recommended search form login signup pagination pager".split()
)
# A name with one of these words tells about a part or a topic, not what it is.
QUALIFIERS = frozenset("has no not with without hide hidden show is tag category topic".split())
# A wrapper of the whole page holds one of these.
HEADLINES = frozenset("h1 article main".split())
TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li".split())
NAME_PARTS = re.compile(r"[A-Za-z][a-z]*|[A-Z]+")


class Node:
    __slots__ = ("tag", "parent", "named", "kept", "children", "chars", "link_chars", "tags", "link_tags", "density", "total", "prose")

    def __init__(self, tag: str, parent: "Node | None", kept: bool, named: bool = False):
        self.tag, self.parent, self.kept = tag, parent, kept
        self.named = named  # as boilerplate, which a wrapper of the page may be too
        self.children: list[Node | str] = []
        self.chars = self.link_chars = self.tags = self.link_tags = 0
        self.density = self.total = 0.0
        self.prose = tag in TEXT_BLOCKS  # whether it is or holds a paragraph, heading or list item


def _is_boilerplate(tag: str, parent: Node) -> bool:
    if tag == "header":  # an article's own header holds its headline
        while parent and parent.tag != "article":
            parent = parent.parent
        return parent is None
    return tag in DROPPED


def _is_named_boilerplate(tag: str, attributes: str) -> bool:
    if tag == "form":
        return True
    if not attributes or tag in ("html", "body", "main"):
        return False
    for _, a, b, c in ATTRIBUTE.findall(attributes):
        for name in (a or b or c).split():
            words = {w.lower() for w in NAME_PARTS.findall(name)}
            if not BOILERPLATE.isdisjoint(words) and QUALIFIERS.isdisjoint(words):
                return True
    return False


def _leave_out_named(nodes: list[Node]) -> None:
    """Leave out the parts named as boilerplate, with all they hold, but not a
    wrapper: a form with over half of the page's text, or another part that also
    holds a headline."""
    if not any(n.named for n in nodes):
        return
    place = {id(n): i for i, n in enumerate(nodes)}
    text = [(n.chars - n.link_chars) * n.kept for n in nodes]
    headline = [n.tag in HEADLINES for n in nodes]
    for i in range(len(nodes) - 1, 0, -1):  # children first
        up = place[id(nodes[i].parent)]
        text[up] += text[i]
        headline[up] |= headline[i]
    for i, n in enumerate(nodes[1:], 1):
        wraps = 2 * text[i] > text[0] and (n.tag == "form" or headline[i])
        n.kept &= n.parent.kept and (wraps or not n.named)


def parse(page: str) -> tuple[Node, list[Node]]:
    """The tree of block elements and its nodes, parents before children."""
    root = Node("html", None, True)
    nodes, node = [root], root
    opened = Counter()  # open elements by tag, so that a stray end tag needs no search

    def leave(until: Node) -> Node:
        """Close the open elements up to this one; returns what holds it."""
        inner = node
        while inner is not until.parent:
            opened[inner.tag] -= 1
            inner = inner.parent
        return inner

    links, has_body = 0, False  # links: whether an <a> is open
    at, end = 0, len(page)
    while at < end:
        token = TOKEN.match(page, at)
        if token is None:  # a tag with a stray quote ends at the next >, an unfinished one at the page's end
            at = page.find(">", at) + 1 or end
            continue
        at = token.end()
        closing, tag, attributes, text = token.groups()
        if text is not None:
            node.children.append(text)
            size = len(text) - text.count(" ")
            node.chars += size
            if links:
                node.link_chars += size
            continue
        if tag is None:
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "br":
                node.children.append(" ")
            elif tag == "a":
                links = 0 if closing else 1
                node.link_tags += not closing
            node.tags += not closing and tag in ("a", "img")
            continue
        if closing:
            if opened[tag]:
                found = node
                while found.tag != tag:
                    found = found.parent
                node, links = leave(found), 0
            continue
        if tag == "html" or (tag == "body" and has_body):
            continue
        has_body |= tag == "body"
        ends = CLOSES.get(tag, ("p",))
        found = node
        if tag in CLOSES and any(opened[t] for t in ends):
            while found.parent is not None and found.tag not in ends and found.tag not in SCOPES:
                found = found.parent
        if found.tag in ends and found.parent is not None:
            node, links = leave(found), 0
        new = Node(tag, node, node.kept and not _is_boilerplate(tag, node), _is_named_boilerplate(tag, attributes))
        node.children.append(new)
        nodes.append(new)
        if tag in RAW:
            close = re.compile(f"</{re.escape(tag)}", re.I).search(page, at)
            at = close.start() if close else end
        if tag not in VOID and not (attributes.endswith("/") and tag in RAW):
            node = new
            opened[tag] += 1
    _leave_out_named(nodes)
    return root, nodes


def choose(root: Node, nodes: list[Node]) -> Node:
    """The node that holds the article."""
    for n in reversed(nodes):  # children first
        n.tags += 1
        # Link text weighs against a node: it is no text, and its tags count twice.
        n.density = max(n.chars - n.link_chars, 0) / (n.tags + n.link_tags)
        if n.total == 0.0:
            n.total = n.density if n.kept else 0.0
        up = n.parent
        if up is not None:
            up.chars += n.chars if n.tag not in RAW else 0
            up.link_chars += n.link_chars
            up.tags += n.tags
            up.link_tags += n.link_tags
            if n.kept:
                up.total += n.density
                up.prose |= n.prose
    body = next((n for n in nodes if n.tag == "body"), root)
    best = max((n for n in nodes if n.kept), key=lambda n: n.total)
    article = best
    while article is not None and article.tag != "article":
        article = article.parent
    if article is not None:
        return article
    while best is not body and best.parent is not None and best.parent is not body and best.parent.density >= body.density:
        best = best.parent
    # A lone paragraph or heading right below the body: its neighbours belong to it.
    if best.parent is not None and best.tag in TEXT_BLOCKS:
        return best.parent
    if best.parent is not body:
        return best
    for n in body.children:
        if isinstance(n, Node) and n is not best:
            n.kept &= n.chars > 2 * n.link_chars and (n.prose or n.density >= body.density)
    return body if any(isinstance(n, Node) and n.kept and n is not best for n in body.children) else best


def blocks(node: Node) -> list[str]:
    """The text of each block in page order, white space made single."""
    out: list[str] = []
    parts: list[str] = []

    def close() -> None:
        text = " ".join(html_text.unescape("".join(parts)).split())
        if text:
            out.append(text)
        parts.clear()

    stack: list[Iterator] = [iter(node.children)]
    while stack:
        child = next(stack[-1], None)
        if isinstance(child, str):
            parts.append(child)
            continue
        if child is None:
            close()
            stack.pop()
        elif child.kept:
            close()
            stack.append(iter(child.children))
    return out


def main_text(page: str | None) -> str:
    """The article of one page, one line per block."""
    if not page:
        return ""
    return "\n".join(blocks(choose(*parse(page))))


def extract_pages(pages: DataFrame) -> DataFrame:
    """Main text of every page: page_id, url, text and n_chars."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = [main_text(p) for p in part.column(2).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    names=["page_id", "url", "text", "n_chars"],
                )

    ship_package(pages.sparkSession)
    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")
