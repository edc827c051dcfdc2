"""Extract the main text of web pages by composite text density.

The density of a node is its characters per tag, lowered where links hold much of the
text.  The node whose children have the largest densities in sum is the centre of the
main text.  The article or main element around it is main text as a whole, or else the
element that holds both its headline and the centre: headlines and short sections are too
sparse to be told by density.  Parts beside the path from there to the body belong to it
when they are as dense as the sparsest node on that path and hold more text than links.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from html.parser import HTMLParser

from pyspark.sql import DataFrame

from postlens.llm.tasks import map_values

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 "
    "hr html li main ol p pre section summary table tbody tfoot thead tr ul".split()
)
# Elements that never hold main text.
DROPPED = frozenset(
    "aside button canvas dialog footer head iframe menu nav noscript object script select style svg "
    "template textarea title video audio".split()
)
# Elements that hold main text on some pages only: old pages are one form as a whole.
DOUBTFUL = frozenset(("form", "header"))
# Words in class, id or role that mark what surrounds an article.
_AROUND = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|masthead|menu|modal|"
    r"nav\w*|newsletter|notices?|popup|promo\w*|related|repl(?:y|ies)|share|sharing|sidebar|social|sponsor\w*|subscribe|"
    r"widget|complementary|contentinfo|search)(?:$|[\s_-])",
    re.IGNORECASE,
)
_TALK = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|repl(?:y|ies))(?:$|[\s_-])", re.IGNORECASE)
# An opening tag ends these open elements, as their end tags may be left out.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_SCOPE = frozenset("article aside blockquote body div dl footer form header html main nav ol section table td th ul".split())


class _Node:
    __slots__ = ("tag", "parent", "parts", "dropped", "doubtful", "hints", "chars", "links", "tags", "link_tags", "density", "total", "level")

    def __init__(self, tag: str, parent: _Node | None, dropped: bool):
        self.tag, self.parent, self.dropped = tag, parent, dropped
        self.parts: list = []
        self.hints = ""
        self.doubtful = False
        self.chars = self.links = self.tags = self.link_tags = 0
        self.density = self.total = 0.0
        # The highest headline in the subtree; 3 stands for none.
        self.level = {"h1": 1, "h2": 2}.get(tag, 3)


class _Tree(HTMLParser):
    """Builds the tree of a page; ``nodes`` holds every kept node after its parent."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.at = _Node("html", None, False)
        self.nodes = [self.at]
        self.open: Counter = Counter()

    def _close(self, tags, scope=frozenset()) -> None:
        if not any(self.open[tag] for tag in tags):
            return
        node = self.at
        while node.parent is not None and node.tag not in tags:
            if node.tag in scope:
                return
            node = node.parent
        while self.at is not node:
            self._leave()
        self._leave()

    def _leave(self) -> None:
        self.open[self.at.tag] -= 1
        self.at = self.at.parent

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Browsers read ``<![`` as a comment up to the next ``>``."""
        return self.rawdata.find(">", i) + 1 or len(self.rawdata)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in ("html", "body"):
            return
        if tag in BLOCKS or tag in DROPPED or tag in DOUBTFUL:
            self._close({"p"}, _SCOPE)
        if tag in _ENDS:
            self._close(_ENDS[tag], {"ul", "ol", "dl", "table"})
        if tag in VOID:
            self.at.parts.append(" " if tag == "br" else "")
            return
        hints = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        hidden = any(k == "hidden" for k, _ in attrs)
        # The header of the article or the main element holds the headline.
        headline = tag == "header" and self.open["article"] + self.open["main"] > 0
        dropped = self.at.dropped or hidden or tag in DROPPED
        node = _Node(tag, self.at, dropped)
        node.doubtful = tag in DOUBTFUL and not headline
        if hints and not dropped and not headline and _AROUND.search(hints):
            node.hints = hints
        self.open[tag] += 1
        if not dropped:
            self.at.parts.append(node)
            self.nodes.append(node)
        self.at = node

    def handle_endtag(self, tag: str) -> None:
        if tag not in ("html", "body"):
            self._close({tag}, frozenset() if tag in _SCOPE or tag in DROPPED or tag in DOUBTFUL else _SCOPE)

    def handle_data(self, data: str) -> None:
        if not self.at.dropped:
            self.at.parts.append(data)


def _drop_doubtful(nodes: list[_Node]) -> list[_Node]:
    """Drop forms and headers, but for those with the main text or the headline; return the rest.

    A form stays if it holds the main element, an article or most of the page's text.  A
    header stays if it stands in a part of the page and has its only headline.
    """
    if not any(n.doubtful for n in nodes):
        return nodes
    text, holds = {id(n): 0 for n in nodes}, {id(n): n.tag in ("main", "article") for n in nodes}
    lists = {id(n): n.tag in ("ul", "ol", "a") for n in nodes}
    headlines, outside = {id(n): n.tag in ("h1", "h2") for n in nodes}, False
    in_header = {}
    for node in nodes:
        above = node.parent is not None and in_header[id(node.parent)]
        in_header[id(node)] = above or node.doubtful and node.tag == "header"
        outside |= headlines[id(node)] and not in_header[id(node)]
    for node in reversed(nodes):
        text[id(node)] += sum(len(p.strip()) for p in node.parts if isinstance(p, str))
        if node.parent is not None:
            text[id(node.parent)] += text[id(node)]
            for held in (holds, headlines, lists):
                held[id(node.parent)] |= held[id(node)]
    for node in nodes:
        if node.parent is not None and node.parent.dropped:
            node.dropped = True
        elif node.doubtful and node.tag == "form":
            node.dropped = not (holds[id(node)] or 2 * text[id(node)] > text[id(nodes[0])])
        elif node.doubtful:
            own = headlines[id(node)] and not lists[id(node)] and not outside and node.parent is not nodes[0]
            node.dropped = not own or holds[id(nodes[0])]
    for node in nodes:
        node.parts = [p for p in node.parts if isinstance(p, str) or not p.dropped]
    return [n for n in nodes if not n.dropped]


def _drop_around(nodes: list[_Node]) -> list[_Node]:
    """Drop the elements whose class, id or role marks what surrounds an article; return the rest.

    Such a word may also tell of an article's layout or subject.  So the main element,
    articles and what holds most of the page's text stay, and so do headers in an
    article.  An advertisement beside a short article does not.  Comments can be longer than their article: they go once it has begun.
    """
    if not any(n.hints for n in nodes):
        return nodes
    plain, marked = {id(n): 0 for n in nodes}, {id(n): n.tag in ("main", "article") for n in nodes}
    for node in reversed(nodes):
        plain[id(node)] += sum(len(p.strip()) for p in node.parts if isinstance(p, str))
        if node.parent is not None:
            plain[id(node.parent)] += plain[id(node)] if node.tag != "a" else 0
            marked[id(node.parent)] |= marked[id(node)]
    begun, articles, inside = False, {}, {}
    for node in nodes:
        within = articles[id(node.parent)] if node.parent is not None else False
        articles[id(node)] = within or node.tag == "article"
        inside[id(node)] = node.tag in ("main", "article") or node.parent is not None and inside[id(node.parent)]
        if node.parent is not None and node.parent.dropped:
            node.dropped = True
        elif node.hints and node.tag != "main":
            beside = marked[id(nodes[0])] and not (marked[id(node)] or inside[id(node)])
            most = 2 * plain[id(node)] > plain[id(nodes[0])] and not beside
            own = node.tag == "article" and not within
            if _TALK.search(node.hints):
                node.dropped = not (own and most or (own or most) and not begun)
            else:
                hints = re.sub("header", "", node.hints, flags=re.IGNORECASE) if within else node.hints
                node.dropped = not (own or most) and bool(_AROUND.search(hints))
        begun = begun or not node.dropped and node.tag in ("h1", "h2")
    for node in nodes:
        node.parts = [p for p in node.parts if isinstance(p, str) or not p.dropped]
    return [n for n in nodes if not n.dropped]


def _measure(nodes: list[_Node]) -> None:
    for node in reversed(nodes):
        node.chars += sum(len(p.strip()) for p in node.parts if isinstance(p, str))
        if node.tag == "a":
            node.links, node.link_tags = node.chars, node.tags + 1
        if node.parent is not None:
            node.parent.chars += node.chars
            node.parent.links += node.links
            node.parent.tags += node.tags + 1
            node.parent.link_tags += node.link_tags
            node.parent.level = min(node.parent.level, node.level)
    body = nodes[0]
    for node in nodes:
        if node.chars:
            plain = max(1, node.chars - node.links)
            base = math.log(node.chars * node.links / plain + body.links * node.chars / max(1, body.chars) + math.e)
            ratio = node.chars * max(1, node.tags) / (max(1, node.links) * max(1, node.link_tags))
            node.density = node.chars / max(1, node.tags) * max(0.0, math.log(max(ratio, 1e-9)) / math.log(base) if base > 1 else math.log(max(ratio, 1)))
        if node.parent is not None:
            node.parent.total += node.density


def _is_links(node: _Node) -> bool:
    return node.tag in _SCOPE and node.chars > 0 and 2 * node.links >= node.chars


def _main_nodes(nodes: list[_Node]) -> tuple[set[int], set[int]]:
    """The nodes whose whole subtrees are main text, and those inside them that are not."""
    centre = max(nodes, key=lambda n: n.total)
    path, node = [centre], centre
    while node.parent is not None:
        node = node.parent
        path.append(node)
    threshold = min(n.density for n in path)
    beside = [[p for p in above.parts if isinstance(p, _Node)] for above in path[1:]]
    articles = [i for i, n in enumerate(path) if n.tag == "article"]
    mains = [i for i, n in enumerate(path) if n.tag == "main"]
    top = articles[-1] if articles else mains[0] if mains else 0
    chosen = set()
    for i in range(top, len(path) - 1):
        before = beside[i][: next(k for k, p in enumerate(beside[i]) if p is path[i])]
        headline = next((k for k, p in enumerate(before) if p.level < path[i].level and not _is_links(p)), None)
        if headline is not None:
            if articles or mains or i + 2 == len(path):
                chosen.update(id(p) for p in before[headline:] if not _is_links(p))
            else:
                top = i + 1
            break
    chosen.add(id(path[top]))
    left = set() if articles else {id(p) for parts, below in zip(beside[:top], path) for p in parts if p is not below and _is_links(p)}
    for parts, below in zip(beside[top:], path[top:]):
        chosen.update(id(p) for p in parts if p is not below and p.density >= threshold and 2 * p.links < p.chars)
    return chosen, left


def main_text(html: str) -> str:
    """The main text of a page: its blocks in page order, joined by two line feeds."""
    tree = _Tree()
    tree.feed(html)
    tree.close()
    nodes = _drop_around(_drop_doubtful(tree.nodes))
    body = nodes[0]
    _measure(nodes)
    chosen, left = _main_nodes(nodes)
    blocks: list[list[str]] = [[]]
    stack = [(body, False, iter(body.parts))]
    stack[0] = (body, id(body) in chosen, stack[0][2])
    while stack:
        node, inside, parts = stack[-1]
        part = next(parts, None)
        if part is None:
            stack.pop()
            if node.tag in BLOCKS:
                blocks.append([])
        elif isinstance(part, str):
            if inside:
                blocks[-1].append(part)
        else:
            if part.tag in BLOCKS:
                blocks.append([])
            elif part.tag in ("td", "th"):
                blocks[-1].append(" ")
            stack.append((part, (inside or id(part) in chosen) and id(part) not in left, iter(part.parts)))
    texts = (" ".join("".join(b).split()) for b in blocks)
    return "\n\n".join(t for t in texts if t)


def extract_main_text(pages: DataFrame, *, html_col: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """Per page: the ``keep`` columns, its main ``text`` and ``n_chars``.

    A null page is empty and has an empty text.  Malformed pages are read as browsers read
    them, as far as that goes.  Long pages take time in proportion, but for those with thousands
    of tags or comments that never end.  Repeated rows give repeated results, an empty table
    gives none, and other columns are not read.
    """

    def extract(html: str | None) -> tuple:
        text = main_text(html or "")
        return text, len(text)

    return map_values(pages.select(*keep, html_col), html_col, {"text": "string", "n_chars": "long"}, lambda: extract)
