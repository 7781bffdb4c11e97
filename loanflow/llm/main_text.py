"""Main text of web pages by scoring the element tree.

Elements that are never part of an article go first, and those named like the furniture
of a page, unless they hold the article or most of the page's text. Every block of text then passes
points for its length and commas to its ancestors, fully to the nearest and less to those
further up, discounted by the share of link text. The best container is kept together
with siblings that score well, or the whole article element around it if there is one.
Without one, the sections beside the container and beside the elements around it are kept
too, if they hold much text outside links or are built like the one that leads to it.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
                    "samp small span strike strong sub sup time tt u var wbr".split())
_NEVER = frozenset("script style noscript template head title nav footer aside button select textarea iframe svg math "
                   "canvas object audio video dialog menu".split())
_ARTICLE = frozenset(["article", "main"])
_WHOLE = frozenset(["html", "body", "article", "main"])
#: Words in class and id names, and roles, of elements around an article.
_NAMES = frozenset("ad ads advert adverts advertisement advertisements advertising sponsor sponsored promo promotion banner "
                   "cookie cookies consent gdpr notice notices popup modal overlay newsletter subscribe signup sidebar widget "
                   "menu nav navbar navigation breadcrumb breadcrumbs pagination pager share sharing social related "
                   "recommended comment comments disqus respond replies footer masthead toolbar".split())
#: Readers' comments often are longer than the article.
_COMMENTS = re.compile(r"(?:^|\s)(?:comments?|disqus|respond|replies)(?![a-z]|-(?:open|closed|on|off))", re.I)
_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar form".split())
#: A new element of the key ends an open one of the value, up to the boundary elements.
_ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
         "th": ("td", "th"), "option": ("option",)}
_BOUNDS = frozenset("html body article main section div table ul ol dl blockquote td th form aside nav header footer".split())


class _Tree(HTMLParser):
    """Elements in page order (parents first) and the text between their edges."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.dropped = ["html"], [0], [False]
        self.classes: list[str | None] = [None]
        self.named: dict[int, bool] = {}  # elements named like page furniture, and forms: whether they hold comments
        self.open = [0]
        self.parts: list[tuple[int, str | None]] = []  # None: the edge of a block

    def _edge(self, tag: str) -> None:
        if tag not in _INLINE:
            self.parts.append((self.open[-1], None))

    def _end(self, names: tuple[str, ...], bounds: frozenset) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[depth]]
            if tag in names:
                del self.open[depth:]
                return
            if tag in bounds:
                return

    def handle_starttag(self, tag, attrs):
        self._edge(tag)
        if tag in _VOID:
            return
        if tag in _ENDS:
            self._end(_ENDS[tag], _BOUNDS - {"td", "th"} if tag == "tr" else _BOUNDS - set(_ENDS[tag]))
        elif tag not in _INLINE:
            self._end(("p",), _BOUNDS)
        parent = self.open[-1]
        self.open.append(len(self.tags))
        self.tags.append(tag)
        self.parents.append(parent)
        attrs = dict(attrs)
        self.classes.append(attrs.get("class"))
        self.dropped.append(self.dropped[parent] or self._never(tag, attrs))
        if not self.dropped[-1] and self._furniture(tag, attrs):
            self.named[len(self.tags) - 1] = any(_COMMENTS.search(attrs.get(x) or "") for x in ("class", "id"))

    def _never(self, tag: str, attrs: dict) -> bool:
        return (tag in _NEVER or "hidden" in attrs or (attrs.get("role") or "").lower() in _ROLES
                or tag == "header" and not self._in_article())

    def _in_article(self) -> bool:
        return any(self.tags[x] in _ARTICLE for x in self.open)

    def _furniture(self, tag: str, attrs: dict) -> bool:
        if tag == "form":
            return True
        if tag in _WHOLE and tag != "article":
            return False
        names = set(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", f"{attrs.get('class')} {attrs.get('id')}").lower()))
        if tag == "header" or "header" in names:  # within an article it holds the title
            return not self._in_article()
        return bool(names & _NAMES)

    def drop_furniture(self) -> None:
        """Drop named elements and forms, but for those that hold the page's only article or most of its text outside links.

        An element beside an article never counts as one, however short the article is.
        """
        n = len(self.tags)
        size, articles, linked = [0] * n, [0] * n, [tag == "a" for tag in self.tags]
        comments = [self.named.get(node, False) for node in range(n)]
        inside = [tag in _ARTICLE and not self.dropped[node] and node not in self.named for node, tag in enumerate(self.tags)]
        for node in range(1, n):
            linked[node] |= linked[self.parents[node]]
            comments[node] |= comments[self.parents[node]]
            articles[node] = int(inside[node] and not inside[self.parents[node]])
            inside[node] |= inside[self.parents[node]]
        for node, data in self.parts:
            if data and not (self.dropped[node] or linked[node] or comments[node]):
                size[node] += len(data.strip())
        for node in range(n - 1, 0, -1):
            size[self.parents[node]] += size[node]
            articles[self.parents[node]] += articles[node]
        for node in range(1, n):
            beside = articles[0] and not articles[node] and not inside[node]
            holds = articles[node] == articles[0] == 1 or 2 * size[node] > size[0] and not beside
            self.dropped[node] |= self.dropped[self.parents[node]] or node in self.named and not holds

    def handle_endtag(self, tag):
        if tag not in _VOID:
            self._edge(tag)
            self._end((tag,), _BOUNDS - {tag} if tag in _INLINE or tag == "p" else frozenset())

    def handle_data(self, data):
        self.parts.append((self.open[-1], data))


def main_text(html: str | None) -> str:
    """The article of a page as one line of text; empty if there is none."""
    tree = _Tree()
    tree.feed(html or "")
    tree.close()
    tree.drop_furniture()
    tags, parents, n = tree.tags, tree.parents, len(tree.tags)
    text, commas, linked = [0] * n, [0] * n, [0] * n
    inside_link = [tag == "a" for tag in tags]
    for node in range(1, n):
        inside_link[node] |= inside_link[parents[node]]
    for node, data in tree.parts:
        if data and not tree.dropped[node]:
            size = len(data.strip())
            text[node] += size
            commas[node] += len(re.findall("[,，、،]", data))
            linked[node] += size * inside_link[node]
    for node in range(n - 1, 0, -1):  # inline text belongs to the block around it
        if tags[node] in _INLINE:
            for counts in (text, commas, linked):
                counts[parents[node]] += counts[node]
                counts[node] = 0
    score, total, links = [0.0] * n, list(text), list(linked)
    for node in range(n):
        if text[node]:
            points, up, share = 1 + commas[node] + min(text[node] / 100, 3), parents[node], 1.0
            if tags[node] in _BOUNDS:  # text straight in a container
                up = node
            for _ in range(4):
                score[up] += points * share
                share /= 2
                up = parents[up]
                if not up:
                    break
    for node in range(n - 1, 0, -1):
        total[parents[node]] += total[node]
        links[parents[node]] += links[node]
    score = [s * (1 - links[i] / total[i]) if total[i] else 0.0 for i, s in enumerate(score)]
    best = max(range(n), key=lambda i: (score[i], -i))
    around, node = best, best
    while node:
        if tags[node] in _ARTICLE:
            around = node
        node = parents[node]
    chosen = {around}
    if tags[around] not in _WHOLE:
        chosen |= {i for i in range(1, n) if parents[i] == parents[around] and total[i] and links[i] < 0.5 * total[i]
                   and (score[i] >= 0.2 * score[best] or tags[i] in ("p", "h1", "h2", "h3", "pre", "blockquote"))}
    if tags[around] not in _ARTICLE:
        much, node, inside = 0.2 * (total[best] - links[best]), around, [[] for _ in range(n)]
        for i in range(1, n):
            inside[parents[i]].append(i)
        while node:
            alike = tree.classes[node] and (tags[node], tree.classes[node])
            chosen |= {i for i in inside[parents[node]] if tags[i] not in _INLINE and links[i] < 0.5 * total[i]
                       and (total[i] - links[i] >= much or (tags[i], tree.classes[i]) == alike)}
            node = parents[node]
    kept = [False] * n
    for node in range(n):
        kept[node] = not tree.dropped[node] and (node in chosen or kept[parents[node]] and node > 0)
    return " ".join("".join(" " if data is None else data for node, data in tree.parts if data is None or kept[node]).split())


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every row of ``pages`` (page_id, url, html string): page_id, url, text, n_chars.

    The whole html is read; a null or empty one, or one without an article, gives an empty
    text. Runs of white space are one space. Rows without a page_id and repeated rows are
    kept.
    """
    def extract(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = [main_text(x) for x in part.column(2).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array([len(x) for x in texts], pa.int64())],
                    ["page_id", "url", "text", "n_chars"])

    return (pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                         F.col("html").cast("string").alias("html"))
            .mapInArrow(extract, "page_id long, url string, text string, n_chars long"))
