"""The main text of web pages by composite text density.

A block's density is its characters for each tag, weighed by how much of it is
link text. The blocks inside a page's article are dense, so the element whose
children's densities have the largest sum holds the main text. The least density
on its way up the page is the threshold for other blocks and articles.
"""

from __future__ import annotations

import heapq
import html
import math
import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempest.llm.tables import prepare_workers


#: Elements without text of the page that may stand inside a sentence.
SILENT = frozenset("script style noscript template svg button select textarea iframe object canvas audio video annotation annotation-xml".split())
#: Elements that never hold a page's own text; an article's own header does.
DROPPED = SILENT | frozenset("nav header footer aside dialog menu head title".split())
#: Elements whose content is not markup up to their end tag.
RAW = frozenset("script style textarea title noscript iframe".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that stand inside a block's text.
INLINE = frozenset("a abbr area b base bdi bdo big br cite code data del dfn em embed font i img input ins kbd label link mark meta "
                   "param picture q s samp small source span strike strong sub sup time track tt u var wbr "
                   "math menclose mfrac mi mn mo mover mpadded mphantom mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable "
                   "mtd mtext mtr munder munderover semantics".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ARTICLES = frozenset(["article", "main"])
#: Words in a class, id or role that mark what surrounds an article, or a wrapper around both.
ASIDE_WORDS = frozenset("ad ads advert advertisement sponsor sponsored promo banner sidebar comment comments disqus reply replies "
                        "cookie cookies consent notice gdpr popup modal nav navigation navbar menu breadcrumb breadcrumbs header "
                        "footer masthead share sharing social related recommended newsletter subscribe signup login widget pager "
                        "pagination complementary contentinfo alert".split())
#: Those that may as well say what a paragraph is about.
TOPIC_WORDS = frozenset("alert banner header menu related reply share social".split())
#: Class names of an article that is a reader's comment or an advert.
FOREIGN_ARTICLES = frozenset("comment reply ad advert advertisement sponsored promo".split())
#: A marked block holds the main text if its longest paragraph is this many times as long as any outside.
LONGER = 4
#: A start tag of these ends an open element of the same group.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
#: An implied end never reaches out of these.
BARRIERS = SILENT | frozenset("ul ol dl table div article section main body blockquote".split())

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)", re.S)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORDS = re.compile(r"[a-z]+")


@dataclass
class Node:
    tag: str
    parent: Node | None = None
    dropped: bool = False
    #: Named like what surrounds an article, or a form.
    marked: bool = False
    #: In an article, or one itself.
    in_article: bool = False
    #: Text pieces and blocks in page order.
    content: list = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    density: float = 0.0
    #: Characters of the paragraphs inside and of the longest, without links and headings, and whether an article holds any.
    held: int = 0
    longest: int = 0
    has_article: bool = False

    def blocks(self) -> list[Node]:
        return [c for c in self.content if isinstance(c, Node)]


def named_like_surroundings(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether class, id or role mark a block as something beside the main text.

    The id of a heading names its topic, and so does that of a section unless it
    holds marking words alone.
    """
    words = set()
    for name, a, b, c in _NAMES.findall(attributes):
        value = (a or b or c).lower()
        found = set(_WORDS.findall(value))
        if tag in ARTICLES:
            found = FOREIGN_ARTICLES.intersection(value.split())
        elif name.lower() == "id" and (tag in HEADINGS or tag == "section" and not found <= ASIDE_WORDS):
            continue
        words |= found & ASIDE_WORDS
    if in_article and (tag == "p" or tag in HEADINGS):
        words -= TOPIC_WORDS
    return bool(words - {"header"} if in_article else words)


def parse(page: str) -> Node:
    """The page's blocks as a tree; inline elements only count as tags of their block.

    Missing end tags, a page that breaks off and stray end tags are taken as browsers do, roughly.
    """
    root = node = Node("body")
    open_links, at = 0, 0

    def text(piece: str) -> None:
        if piece and not node.dropped:
            node.content.append(piece)
            count = len("".join(html.unescape(piece).split()))
            node.chars += count
            node.link_chars += count if open_links else 0

    while match := _MARKUP.search(page, at):
        text(page[at:match.start()])
        at = match.end()
        closing, tag = match[1], (match[2] or "").lower()
        if not tag or tag in ("html", "body"):
            continue
        if tag in INLINE:
            if not closing:
                node.tags += 1
                node.link_tags += tag == "a"
            if tag == "a":
                open_links = 0 if closing else 1
            elif tag == "br" and not node.dropped:
                node.content.append(" ")
            continue
        if closing:
            up = node
            while up.parent and up.tag != tag:
                up = up.parent
            if up.parent:
                node = up.parent
            continue
        ends = CLOSES.get(tag) or ({"p"} if tag not in VOID | SILENT else set())
        up = node
        while up.parent and up.tag not in ends and up.tag not in BARRIERS:
            up = up.parent
        if up.parent and up.tag in ends:
            node = up.parent
        dropped = node.dropped or tag in DROPPED and not (tag == "header" and node.in_article)
        marked = tag == "form" or bool(match[3]) and named_like_surroundings(tag, match[3], node.in_article)
        child = Node(tag, node, dropped, marked, node.in_article or tag in ARTICLES)
        node.content.append(child)
        if tag in RAW:
            end = re.compile(rf"</{tag}", re.I).search(page, at)
            at = end.start() if end else len(page)
        if tag not in VOID:
            node, open_links = child, 0
    text(page[at:])
    return root


def drop_marked(root: Node) -> None:
    """Drop the marked blocks, but for those around the main text.

    A marked block stays if it holds an article and no article has text
    outside marked blocks, or if it holds most of the text and far longer
    paragraphs than there are outside; beside an article it never does. Blocks with the most text come first;
    what is marked inside one that stays is judged in turn.
    """
    order, queue = [], [root]
    while queue:
        node = queue.pop()
        order.append(node)
        queue += [b for b in node.blocks() if not b.dropped]
    own = lambda n: 0 if n.tag in HEADINGS else n.chars - n.link_chars
    is_article = lambda n: n.tag in ARTICLES and not n.marked
    for node in reversed(order):
        inside = [b for b in node.blocks() if not b.dropped]
        node.held = own(node) + sum(b.held for b in inside)
        node.longest = max([own(node), *(b.longest for b in inside)])
        node.has_article = is_article(node) and node.held > 0 or any(b.has_article for b in inside)

    held = longest = seen = 0
    in_article = False
    marked, queue = [], [(root, False)]
    while True:
        while queue:
            node, inside = queue.pop()
            inside = inside or is_article(node)
            held, longest = held + own(node), max(longest, own(node))
            in_article = in_article or inside and own(node) > 0
            for b in node.blocks():
                if b.marked and not b.dropped:
                    b.dropped, seen = True, seen + 1
                    heapq.heappush(marked, (not b.has_article, -b.held, seen, b, inside))
                elif not b.dropped:
                    queue.append((b, inside))
        if not marked:
            return
        *_, node, inside = heapq.heappop(marked)
        if not in_article and node.has_article or (inside or not in_article) and node.held > held and node.longest >= LONGER * longest:
            node.dropped = False
            queue.append((node, inside))


def measure(root: Node) -> list[Node]:
    """Sum characters and tags over every subtree, set densities, and return the kept blocks, parents first."""
    order, queue = [], [root]
    while queue:
        node = queue.pop()
        order.append(node)
        queue += [b for b in reversed(node.blocks()) if not b.dropped]
    for node in reversed(order):
        for b in node.blocks():
            if not b.dropped:
                node.chars += b.chars
                node.link_chars += b.link_chars
                node.tags += b.tags + 1
                node.link_tags += b.link_tags
    share = root.link_chars / max(1, root.chars)
    for node in order:
        plain = max(1, node.chars - node.link_chars)
        base = math.log(node.chars / plain * node.link_chars + share * node.chars + math.e)
        weight = max(1.0, node.chars / max(1, node.link_chars) * max(1, node.tags) / max(1, node.link_tags))
        node.density = node.chars / max(1, node.tags) * math.log(weight) / base if node.chars else 0.0
    return order


def select(root: Node) -> list[Node]:
    """The blocks that hold the main text, in page order.

    The block with the largest sum of child densities comes first, with the
    article around it. The least density on its way up to the body is the
    threshold: headings and dense blocks beside that way are kept, and articles
    with a block that dense, unless their text is mostly links.
    """
    order = [n for n in measure(root) if n.chars]
    if not order:
        return []
    total = lambda n: sum(b.density for b in n.blocks() if not b.dropped)
    best = max(order, key=lambda n: (total(n), n.density))
    path = [best]
    while path[-1].parent:
        path.append(path[-1].parent)
    threshold = min(n.density for n in path)
    peak = {}
    for n in reversed(order):
        peak[id(n)] = max([n.density, *(peak.get(id(b), 0.0) for b in n.blocks())])

    around = [n for tag in ("main", "article") for n in path if n.tag == tag]
    chosen, inside, covered = [], {id(n) for n in path}, set()
    for n in order:
        if id(n.parent) in covered:
            covered.add(id(n))
            continue
        beside = id(n) not in inside and 2 * n.link_chars < n.chars
        if (n is (around[-1] if around else best)
                or beside and n.tag in ARTICLES and peak[id(n)] >= threshold
                or beside and id(n.parent) in inside and not n.has_article and (n.density >= threshold or n.tag in HEADINGS)):
            chosen.append(n)
            covered.add(id(n))
    return chosen


def main_text(page: str) -> str:
    """The article's text: a line for each block, with single blanks inside; empty if there is none."""
    lines: list[str] = []
    held: list[str] = []

    def close() -> None:
        line = " ".join(html.unescape("".join(held)).split())
        held.clear()
        if line:
            lines.append(line)

    root = parse(page)
    drop_marked(root)
    for node in select(root):
        queue: list[Node | str | None] = [node]
        while queue:
            part = queue.pop()
            if isinstance(part, str):
                held.append(part)
            elif part is None:
                close()
            elif not part.dropped:
                close()
                queue += [None, *reversed(part.content)]
    return "\n".join(lines)


def extract_main_text(spark: SparkSession, pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                      html_col: str = "html") -> DataFrame:
    """One row per page: id, url, text, n_chars.

    A null or empty page, or one without main text, gives an empty text.
    Pages are independent, so nulls and repeats in other columns pass through.
    """
    prepare_workers(spark)

    def extract(batches):
        for batch in batches:
            texts = [main_text(p.as_py() or "") for p in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                             ["id", "url", "text", "n_chars"])

    return (pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"), F.col(html_col).cast("string").alias("html"))
            .mapInArrow(extract, "id long, url string, text string, n_chars long"))
