"""Main text of web pages by belief propagation over the tree of page elements.

Every block element and every run of text in it is a node that is either content or not.
Potentials say how likely a child shares its parent's state and how likely a content or
other node has a given tag, class word or text shape. They are counted on labelled pages.
Messages pass from the leaves to the root and back; text whose marginal favours content
is kept.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from importlib.resources import files
from math import exp, log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt "
                   "ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SILENT = frozenset("script style template noscript head title svg iframe object select option button textarea".split())
#: What may stand in a head; anything else ends it, as its end tag can be left out.
IN_HEAD = frozenset("base basefont bgsound head html link meta noframes noscript script style template title".split())
#: A start tag closes an open element of its group up to the nearest of the stoppers.
CLOSES = {
    **dict.fromkeys("address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 "
                    "h4 h5 h6 header hr main menu nav ol p pre section table ul".split(), ({"p"}, {"table", "td", "th"})),
    "li": ({"li", "p"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd", "p"}, {"dl"}), "dd": ({"dt", "dd", "p"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
}
_SPACE = re.compile(r"\s+")
_WORD = re.compile(r"[a-z]+")


class PageTree(HTMLParser):
    """Nodes in page order, parents first: ``parents``, ``features`` and, for text runs, ``texts``."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parents, self.features, self.texts, self.labels = [-1], [["root"]], [None], [0]
        self.open: list[tuple[str, int, bool]] = [("", 0, False)]
        self.depths: Counter[str] = Counter()  # how many elements of each name are open
        self.run: list[str] = []
        self.linked = 0
        self.feed(html)
        self.close()
        self.end_run()

    def _node(self, features: list[str], text: str | None, label: int) -> int:
        self.parents.append(self.open[-1][1])
        self.features.append(features)
        self.texts.append(text)
        self.labels.append(label)
        return len(self.parents) - 1

    def _push(self, tag: str, node: int, silent: bool) -> None:
        self.open.append((tag, node, silent))
        self.depths[tag] += 1

    def _cut(self, depth: int) -> None:
        """Close all open elements from this depth on."""
        self.depths.subtract(tag for tag, _, _ in self.open[depth:])
        del self.open[depth:]

    def parse_comment(self, i: int, report: int = 1) -> int:
        """A comment that is never closed takes the rest of the page."""
        end = super().parse_comment(i, report)
        return len(self.rawdata) if end < 0 else end

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Sections like <![if ...]> end at the next bracket, as comments do in browsers."""
        return self.rawdata.find(">", i) + 1 or len(self.rawdata)

    def end_run(self) -> None:
        text = _SPACE.sub(" ", "".join(self.run)).strip()
        if text:
            links = self.linked / len(text)
            size = len(text)
            shape = "links" if links > 0.5 else "short" if size < 25 else "middle" if size < 60 else "long"
            self._node([f"text:{shape}"], text, self.labels[self.open[-1][1]])
        self.run, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.open[-1][0] == "head" and tag not in IN_HEAD:
            self._cut(-1)
        if tag in CLOSES:
            closing, stoppers = CLOSES[tag]
            for depth in range(len(self.open) - 1, 0, -1) if any(self.depths[name] > 0 for name in closing) else ():
                if self.open[depth][0] in stoppers:
                    break
                if self.open[depth][0] in closing:
                    self.end_run()
                    self._cut(depth)
                    break
        silent = self.open[-1][2] or tag in SILENT
        if tag in INLINE:
            if tag in ("br", "img"):
                self.run.append(" ")
            if tag not in VOID:
                self._push(tag, self.open[-1][1], silent)
            return
        self.end_run()
        if tag in VOID:
            return
        given = dict(attrs)
        names = " ".join(given.get(name) or "" for name in ("id", "class", "role")).lower()
        if tag == "div" == self.open[-1][0] and not given and self.features[self.open[-1][1]] == ["tag:div"]:
            # Bare boxes in bare boxes say nothing more, however deep they go.
            self._push(tag, self.open[-1][1], silent)
            return
        label = 1 if "data-main" in given else 0 if "data-rest" in given else self.labels[self.open[-1][1]]
        node = self._node([f"tag:{tag}", *{f"name:{word}" for word in _WORD.findall(names)}], None, label)
        self._push(tag, node, silent)

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1) if self.depths[tag] > 0 else ():
            if self.open[depth][0] == tag:
                if any(name not in INLINE for name, _, _ in self.open[depth:]):
                    self.end_run()
                self._cut(depth)
                return
            if tag in INLINE and self.open[depth][0] not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if self.open[-1][0] == "head" and data.strip():
            self._cut(-1)
        if not self.open[-1][2]:
            self.run.append(data)
            if any(name == "a" for name, _, _ in self.open[-4:]):
                self.linked += len(data.strip())


class ContentModel:
    """Log potentials, counted on pages labelled with data-main and data-rest."""

    def __init__(self, labelled: str, smoothing: float = 0.1):
        pairs, seen, nodes = (Counter(), Counter()), (Counter(), Counter()), [0, 0]
        for page in re.findall(r"<page>(.*?)</page>", labelled, re.S):
            tree = PageTree(page)
            for parent, features, label, text in zip(
                    tree.parents[1:], tree.features[1:], tree.labels[1:], tree.texts[1:]):
                pairs[text is not None][tree.labels[parent], label] += 1
                nodes[label] += 1
                seen[label].update(features)
        #: P(child's state | parent's state), for child elements and for runs of text
        self.edges = [[[(count[a, b] + smoothing) / (count[a, 0] + count[a, 1] + 2 * smoothing) for b in (0, 1)]
                       for a in (0, 1)] for count in pairs]
        #: log P(feature | content) - log P(feature | other)
        self.evidence = {feature: log((seen[1][feature] + smoothing) / (nodes[1] + 2 * smoothing))
                         - log((seen[0][feature] + smoothing) / (nodes[0] + 2 * smoothing))
                         for feature in {*seen[0], *seen[1]}}

    def marginals(self, tree: PageTree) -> list[float]:
        """The chance of every node to be content, by sum-product up and down the tree."""
        own = [sum(self.evidence.get(feature, 0.0) for feature in features) for features in tree.features]
        below = own[:]  # log odds of a node's state given its own and all lower evidence
        up = [0.0] * len(own)
        for i in range(len(own) - 1, 0, -1):
            odds = exp(max(-500.0, min(500.0, below[i])))
            (stay0, leave0), (leave1, stay1) = self.edges[tree.texts[i] is not None]
            up[i] = log(leave1 + stay1 * odds) - log(stay0 + leave0 * odds)
            below[tree.parents[i]] += up[i]
        total = below[:]
        total[0] -= 3.0
        for i in range(1, len(own)):
            odds = exp(max(-500.0, min(500.0, total[tree.parents[i]] - up[i])))
            (stay0, leave0), (leave1, stay1) = self.edges[tree.texts[i] is not None]
            total[i] = below[i] + log(leave0 + stay1 * odds) - log(stay0 + leave1 * odds)
        return [1 / (1 + exp(max(-500.0, min(500.0, -x)))) for x in total]

    def main_text(self, html: str | None) -> str:
        """Content blocks in page order, one per line."""
        if not html:
            return ""
        tree = PageTree(html)
        return "\n".join(text for text, chance in zip(tree.texts, self.marginals(tree)) if text and chance > 0.5)


def default_model() -> ContentModel:
    return ContentModel(files(__package__).joinpath("labelled_pages.html").read_text(encoding="utf-8"))


def _extracted(batches: Iterator[pa.RecordBatch], model: ContentModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low in range(0, len(batch), 500):
            part = batch.slice(low, 500)
            texts = [model.main_text(html.as_py()) for html in part["html"]]
            yield pa.RecordBatch.from_arrays(
                [part["page_id"], part["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"])


def extract_pages(pages: DataFrame, model: ContentModel | None = None) -> DataFrame:
    """One row per page: page_id, url, text, n_chars.

    Reads page_id, url and html; other columns are ignored. A page without content, an
    empty and a null one have an empty text. Repeated rows stay repeated. Character
    references are decoded, white space inside a block is one space, and blocks are
    separated by a line end.
    """
    model = model or default_model()
    return pages.select("page_id", "url", "html").mapInArrow(
        lambda batches: _extracted(batches, model), "page_id bigint, url string, text string, n_chars bigint")


def page_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every row of ``pages``."""
    return extract_pages(spark.read.parquet(f"{folder}/pages.parquet"))
