"""Main text of web pages by minimum-cut labelling.

A page is read as a sequence of text blocks.  A small linear classifier turns
each block's markup, length and links into a cost for calling it content or
boilerplate; these costs are the capacities to the two terminals of a graph.
Blocks that follow each other or share a parent are joined by smoothness edges
that weigh more the closer they are in the document tree.  The minimum cut is
the labelling of least total cost.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict, deque

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose text is never shown as part of the page.
HIDDEN = "script|style|noscript|template|textarea|select|svg|iframe|object|title|button"
TOKEN = re.compile(
    r"<svg\b(?:[^>\"']|\"[^\"<]*\"|'[^'<]*'|[\"'])*+(?<=/)>"
    rf"|<!--.*?(?:-->|\Z)|<({HIDDEN})\b(?:[^>\"']|\"[^\"<]*\"|'[^'<]*'|[\"'])*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"<]*\"|'[^'<]*'|[\"'])*+)>|<[!?][^>]*>",
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|aria-label)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
#: Elements that stay inside a line of text.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements, and words in class, id and role, that mark boilerplate.
BOILERPLATE_TAGS = frozenset("nav footer aside form menu dialog head fieldset".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments complementary consent cookie cookies"
    " disqus footer form gdpr login masthead menu menus modal nav navbar navigation newsletter notice notices pagination popup promo"
    " related reply replies respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Parts of a class name that tell a state, as in "has-sidebar" or
#: "share-enabled"; such a name doesn't say what the element is.
STATES = frozenset("has with without no not is enabled disabled open opened closed on off allowed active ready".split())
COMMENTS = re.compile("comment|repl|respond|disqus", re.I)
MARKUP, ARTICLE, LINKS, SMOOTH = 8.0, 3.0, 4.0, 0.8
ENDS_SENTENCE = tuple(".!?…。！？\"”»")


def _marked(attributes: str, words: frozenset[str]) -> bool:
    """Whether a name in class, id or role holds one of ``words``."""
    names = (re.split(r"[^a-z]+", name) for _, value in ATTRIBUTE.findall(attributes) for name in value.lower().split())
    return any(words.intersection(parts) and not STATES.intersection(parts) for parts in names)


class Element:
    """``marked``: it looks like boilerplate; ``named``: by its attributes and not
    as a place for comments, so it may as well be the page's layout."""

    __slots__ = ("tag", "parent", "depth", "article", "marked", "named", "held", "cost", "spared")

    def __init__(self, tag: str, parent: Element | None, attributes: str = ""):
        self.tag, self.parent = tag, parent
        self.depth = parent.depth + 1 if parent else 0
        self.article = tag in ("article", "main") or bool(parent and parent.article)
        self.marked, self.named = tag in BOILERPLATE_TAGS or tag == "header" and not self.article, False
        if attributes and not self.marked and tag not in ("html", "body", "main"):
            self.marked = _marked(attributes, frozenset(("comment", "reply")) if tag == "article" else BOILERPLATE_WORDS)
            self.named = self.marked and tag != "article" and not COMMENTS.search(attributes)
        self.held, self.cost, self.spared = 0, 0.0, 0.0


def weigh(elements: list[Element]) -> None:
    """What the markup around each element costs, from the text held by each.

    A form with most of the page's text is the page itself, as some servers
    write it, and so is a named element with nearly all of it.  One with more
    than half is taken for a layout: its name doesn't count inside its articles.
    Comments can outweigh a story, so their section is never taken for either.
    """
    for element in reversed(elements[1:]):
        element.parent.held += element.held
    total = elements[0].held
    for element in elements[1:]:
        outer, share = element.parent, element.held / total if total else 0
        whole = share > (0.5 if element.tag == "form" else 0.9) and (element.named or element.tag == "form")
        own = MARKUP * (element.marked and not whole)
        element.cost, element.spared = outer.cost + own, outer.spared + own * (element.named and share > 0.5)
        if element.tag in ("article", "main"):
            element.cost, element.spared = element.cost - element.spared, 0.0


def blocks(page: str) -> list[tuple[str, float, Element]]:
    """Text, share of characters in links, and enclosing element of each block."""
    found, text, linked = [], [], 0
    here, open_links, at = Element("", None), 0, 0
    elements, open_tags = [here], Counter()

    def close_block() -> None:
        nonlocal text, linked
        words = " ".join(html.unescape("".join(text)).split())
        if words:
            found.append((words, min(1.0, linked / len(words)), here))
            here.held += max(0, len(words) - linked)
        text, linked = [], 0

    for token in TOKEN.finditer(page):
        if token.start() > at:
            piece = page[at:token.start()]
            text.append(piece)
            if open_links:
                linked += len(piece.strip())
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "a":
                open_links = max(0, open_links + (-1 if token[2] else 1))
            continue
        if tag == "br":
            text.append(" ")
            continue
        close_block()
        if token[2]:
            closed = not open_tags[tag]
            while not closed:
                closed = here.tag == tag
                open_tags[here.tag] -= 1
                here = here.parent
            open_links = 0
        elif tag not in VOID:
            if tag in ("p", "li", "dt", "dd", "tr", "td", "th", "option") and here.tag == tag:
                open_tags[tag] -= 1
                here = here.parent
            here = Element(tag, here, token[4])
            open_tags[tag] += 1
            elements.append(here)
    text.append(page[at:])
    close_block()
    weigh(elements)
    return found


def lean(text: str, links: float, element: Element) -> float:
    """How much cheaper it is to call a block content than boilerplate."""
    words = text.count(" ") + 1
    # A list of links in an article is as good as its text, if nothing marks it.
    score = min(words, 40) / 10 - 0.7 - LINKS * links / (1 + element.article) - element.cost
    score += ARTICLE * element.article + 0.5 * (element.tag in ("p", "blockquote", "pre", "h1", "h2"))
    score += 1.0 * (words > 2 and links < 0.5 and text.endswith(ENDS_SENTENCE))
    if "©" in text or "copyright" in text[:80].lower():
        score -= 2
    return score


def closeness(a: Element, b: Element) -> float:
    """Smoothness between two blocks by the steps between them in the tree."""
    steps = 0
    while a is not b:
        if a.depth >= b.depth:
            a = a.parent
        else:
            b = b.parent
        steps += 1
    return SMOOTH / (1 + steps / 2)


def minimum_cut(leans: list[float], edges: dict[int, dict[int, float]]) -> list[bool]:
    """For each node, whether it is on the source (content) side.

    A node whose own lean outweighs all its edges is on that side in every
    minimum cut.  Such nodes are settled first and their edges added to their
    neighbours' leans; augmenting paths decide among the rest."""
    leans, side = list(leans), [None] * len(leans)
    pull = [sum(edges[i].values()) for i in range(len(leans))]
    check = deque(range(len(leans)))
    while check:
        i = check.popleft()
        if side[i] is None and abs(leans[i]) >= pull[i]:
            side[i] = leans[i] > 0
            for j, weight in edges[i].items():
                if side[j] is None:
                    leans[j] += weight if side[i] else -weight
                    pull[j] -= weight
                    check.append(j)
    rest = [i for i, s in enumerate(side) if s is None]
    if rest:
        source, sink = -1, -2
        room: dict[int, dict[int, float]] = defaultdict(lambda: defaultdict(float))
        for i in rest:
            room[source if leans[i] > 0 else i][i if leans[i] > 0 else sink] += abs(leans[i])
            for j, weight in edges[i].items():
                if side[j] is None:
                    room[i][j] += weight
        while True:
            came, line = {source: source}, deque([source])
            while line and sink not in came:
                a = line.popleft()
                for b, r in room[a].items():
                    if r > 1e-9 and b not in came:
                        came[b] = a
                        line.append(b)
            if sink not in came:
                break
            path, b = [], sink
            while b != source:
                path.append((came[b], b))
                b = came[b]
            flow = min(room[a][b] for a, b in path)
            for a, b in path:
                room[a][b] -= flow
                room[b][a] += flow
        for i in rest:
            side[i] = i in came
    return side


def main_text(page: str | None) -> str:
    """The page's content blocks in order, joined by one space."""
    found = blocks(page or "")
    edges: dict[int, dict[int, float]] = defaultdict(dict)
    last: dict[int, int] = {}
    for i, (_, _, element) in enumerate(found):
        near = {i - 1} if i else set()
        parent = id(element.parent)
        if parent in last:
            near.add(last[parent])
        for j in near:
            edges[i][j] = edges[j][i] = closeness(found[j][2], element)
        last[parent] = i
    content = minimum_cut([lean(*block) for block in found], edges)
    return " ".join(text for (text, _, _), chosen in zip(found, content) if chosen)


def extract_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Per row of ``pages``: its id and url, the main ``text`` and its length
    ``n_chars`` in code points.

    The article stays; menus, headers, footers, sidebars, notices, adverts,
    forms, scripts and reader comments go.  Character references are decoded
    and white space within a block becomes one space.  A null, empty or
    textless page has an empty text.  Repeated rows are extracted each.
    """

    @F.arrow_udf("string")
    def extract(column: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in column], pa.string())

    return pages.select(id_column, url_column, extract(F.col(html_column)).alias("text")).withColumn("n_chars", F.length("text").cast("long"))
