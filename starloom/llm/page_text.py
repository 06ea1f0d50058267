"""The main text of web pages, by boosted trees over the nodes of a page.

Each element of a page gets statistics of its subtree (text, links, marks, tags),
of its place (depth, order, siblings) and of its tag and attribute words. Boosted
trees turn these into the chance that the element holds main text. The choice for
a whole page is then the likeliest one in which nothing inside a rejected element
is kept, so an element and its ancestors never contradict each other.

The trees are trained on sample pages of known layout (page_samples), so no
labelled pages are needed. A null or empty page has an empty text; broken markup
is read as far as it goes. Repeated ids keep all their rows.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .page_samples import MAIN, sample_pages
from .words import slices

# A comment, an element whose content is no text, a tag, or a declaration. A head may lack its
# end tag and goes on as long as what follows can stand in it; an svg may close itself.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<svg\b[^>]*(?:(?<=/)>|>(?:.*?</svg\s*>)?)"
    r"|<head\b[^>]*>(?:\s+|<!--.*?-->|<(title|script|style|template|noscript)\b[^>]*>.*?</\2\s*>|<(?:meta|link|base)\b[^>]*>)*+(?:</head\s*>)?"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)/?>|<[!?][^>]*>", re.S | re.I)
_WORDS = re.compile(r"[a-z]+")
_ATTRIBUTES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)

_VOID = {"br", "hr", "img", "input", "meta", "link", "area", "base", "col", "embed", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "dfn", "em", "font", "i", "kbd", "label", "mark", "q", "s",
           "samp", "small", "span", "strong", "sub", "sup", "time", "u", "var", "wbr"}
# An open element of the kind named first ends where one of the others starts.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}

# Words of class, id and role attributes, by what they say about an element.
ATTRIBUTE_WORDS = {
    "menu": {"nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "tabs", "pagination", "pager", "toc"},
    "frame": {"header", "masthead", "footer", "bottom", "top", "copyright", "banner", "logo"},
    "side": {"sidebar", "side", "aside", "widget", "related", "recommended", "more", "popular", "trending", "complementary"},
    "advert": {"ad", "ads", "advert", "advertisement", "sponsor", "sponsored", "promo", "promotion", "adsense", "teaser"},
    "notice": {"cookie", "cookies", "consent", "notice", "alert", "popup", "modal", "overlay", "gdpr", "disclaimer", "message"},
    "form": {"form", "search", "login", "signup", "subscribe", "newsletter", "contact", "share", "social", "button"},
    "comment": {"comment", "comments", "reply", "replies", "discussion", "disqus", "respond", "feedback", "thread"},
    "main": {"article", "content", "main", "post", "entry", "story", "body", "text", "page", "blog", "news", "single"},
}
TAG_GROUPS = [{"article"}, {"main"}, {"section"}, {"div"}, {"p", "blockquote", "pre"}, {"h1", "h2", "h3", "h4", "h5", "h6"}, {"ul", "ol", "dl"}, {"li", "dt", "dd"},
              {"a"}, {"nav"}, {"header"}, {"footer"}, {"aside"}, {"form", "button", "select", "textarea", "input", "label", "fieldset"}, {"table", "tr", "td", "th", "tbody"}, _INLINE - {"a"}]
_GROUP_OF = {tag: i for i, group in enumerate(TAG_GROUPS) for tag in group}


class Page:
    """Elements of a page in page order, each with its parent, and its text runs."""

    def __init__(self, source: str) -> None:
        self.tags, self.parents, self.words = ["body"], [-1], [frozenset()]
        self.runs: list[tuple[int, int, str]] = []  # element, block, text
        open_elements, block, at = [0], 0, 0
        for m in _MARKUP.finditer(source):
            if m.start() > at:
                self.runs.append((open_elements[-1], block, source[at:m.start()]))
            at = m.end()
            tag = m[4]
            if not tag:
                continue
            tag = tag.lower()
            if tag not in _INLINE and tag != "br":
                block += 1
            if tag == "br":
                self.runs.append((open_elements[-1], block, " "))
            elif m[3]:
                for depth in range(len(open_elements) - 1, 0, -1):
                    if self.tags[open_elements[depth]] == tag:
                        del open_elements[depth:]
                        break
            elif tag not in _VOID and tag not in ("html", "body"):
                # A paragraph, with what is open in it, ends where another block starts.
                if tag not in _INLINE:
                    for depth in range(len(open_elements) - 1, 0, -1):
                        name = self.tags[open_elements[depth]]
                        if name == "p" or tag in _ENDS.get(name, ()):
                            del open_elements[depth:]
                            break
                        if name not in _INLINE:
                            break
                self.tags.append(tag)
                self.parents.append(open_elements[-1])
                names = " ".join(_ATTRIBUTES.findall(m[5])) if m[5] else ""
                self.words.append(frozenset(_WORDS.findall(names.lower())))
                open_elements.append(len(self.tags) - 1)
        if at < len(source):
            self.runs.append((open_elements[-1], block, source[at:]))

    def features(self) -> np.ndarray:
        """One row of numbers for each element."""
        n = len(self.tags)
        parent = np.array(self.parents)
        own = np.zeros((n, 5))  # characters, in links, sentence marks, words, elements
        own[:, 4] = 1
        link = np.zeros(n, bool)
        depth = np.zeros(n)
        menu = np.zeros((n, len(ATTRIBUTE_WORDS)))
        groups = np.zeros((n, len(TAG_GROUPS)))
        for i in range(n):
            tag, p = self.tags[i], self.parents[i]
            link[i] = tag == "a" or (p >= 0 and link[p])
            depth[i] = depth[p] + 1 if p >= 0 else 0
            if tag in _GROUP_OF:
                groups[i, _GROUP_OF[tag]] = 1
            if self.words[i]:
                menu[i] = [not words.isdisjoint(self.words[i]) for words in ATTRIBUTE_WORDS.values()]
        for element, _, text in self.runs:
            size = len(text.strip())
            own[element, :4] += size, size * link[element], text.count(". ") + text.count(".\n") + text.rstrip().endswith("."), text.count(" ") + (size > 0)
        before = np.cumsum(own[:, 0]) - own[:, 0]
        total = own.copy()
        children, order = np.zeros(n), np.zeros(n)
        for i in range(n - 1, 0, -1):
            total[parent[i]] += total[i]
        for i in range(1, n):
            order[i] = children[parent[i]]
            children[parent[i]] += 1
        page, above = max(1.0, total[0, 0]), np.maximum(parent, 0)
        size = np.maximum(total[:, 0], 1)
        around = np.maximum(total[above, 0], 1)
        return np.column_stack([
            np.log1p(total[:, 0]), total[:, 0] / page, total[:, 1] / size, total[:, 2] / np.maximum(total[:, 3], 1) * 10,
            total[:, 4] / size * 100, total[:, 3] / total[:, 4], depth, before / page, children, order,
            children[above], total[:, 0] / around, order / np.maximum(children[above], 1), menu, menu[above], groups, groups[above]])

    def text(self, kept: np.ndarray) -> str:
        """Text of the kept elements: one space for white space in a block and between blocks."""
        blocks: list[list[str]] = []
        last = None
        for element, block, text in self.runs:
            if kept[element]:
                if block != last:
                    blocks.append([])
                    last = block
                blocks[-1].append(text)
        joined = (" ".join(html.unescape("".join(parts)).split()) for parts in blocks)
        return " ".join(part for part in joined if part)


class BoostedTrees:
    """Trees of one depth, each fitted to what the ones before leave unexplained."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 5, rate: float = 0.2, bins: int = 20) -> None:
        self.depth, self.trees = depth, []
        cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in rows.T]
        binned = np.column_stack([np.searchsorted(cut, c) for cut, c in zip(cuts, rows.T)])
        width, features = bins + 1, rows.shape[1]
        score = np.zeros(len(rows))
        for _ in range(trees):
            chance = 1 / (1 + np.exp(-score))
            slope, curve = labels - chance, chance * (1 - chance)
            node = np.zeros(len(rows), np.int64)
            feature, value = np.zeros(2**depth - 1, np.int64), np.full(2**depth - 1, np.inf)
            for level in range(depth):
                first, count = 2**level - 1, 2**level
                cells = ((node - first)[:, None] * features + np.arange(features)) * width + binned
                sums = [np.bincount(cells.ravel(), np.repeat(w, features), count * features * width).reshape(count, features, width).cumsum(2)
                        for w in (slope, curve)]
                g, h = (s[:, :, -1:] for s in sums)
                gain = sums[0] ** 2 / (sums[1] + 1) + (g - sums[0]) ** 2 / (h - sums[1] + 1) - g ** 2 / (h + 1)
                best = gain.reshape(count, -1).argmax(1)
                for i, (f, b) in enumerate(zip(best // width, best % width)):
                    if b < len(cuts[f]) and gain[i, f, b] > 1e-6:
                        feature[first + i], value[first + i] = f, cuts[f][b]
                node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[node]] > value[node])
            leaf = node - (2**depth - 1)
            leaves = rate * np.bincount(leaf, slope, 2**depth) / (np.bincount(leaf, curve, 2**depth) + 1)
            self.trees.append((feature, value, leaves))
            score += leaves[leaf]

    def scores(self, rows: np.ndarray) -> np.ndarray:
        out, at = np.zeros(len(rows)), np.arange(len(rows))
        for feature, value, leaves in self.trees:
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (rows[at, feature[node]] > value[node])
            out += leaves[node - len(feature)]
        return out


def train() -> BoostedTrees:
    """Learn from sample pages which elements hold main text."""
    rows, labels = [], []
    for source in sample_pages():
        page = Page(source)
        holds = np.zeros(len(page.tags))
        for element, _, text in page.runs:
            if MAIN in text:
                holds[element] = 1
        for i in range(len(holds) - 1, 0, -1):
            holds[page.parents[i]] = max(holds[page.parents[i]], holds[i])
        page.runs = [(element, block, text.replace(MAIN, "")) for element, block, text in page.runs]
        rows.append(page.features())
        labels.append(holds)
    return BoostedTrees(np.concatenate(rows), np.concatenate(labels))


def choose(parents: list[int], scores: np.ndarray) -> np.ndarray:
    """The likeliest choice of elements in which every kept one has a kept parent."""
    # Log likelihoods, each less that of rejecting the element: keeping adds the score.
    best = scores.tolist()
    for i in range(len(best) - 1, 0, -1):
        if best[i] > 0:
            best[parents[i]] += best[i]
    kept = np.zeros(len(best), bool)
    for i, gain in enumerate(best):
        kept[i] = gain > 0 and (i == 0 or kept[parents[i]])
    return kept


def main_texts(pages: DataFrame) -> DataFrame:
    """The columns of `pages` (any, with `html`) but html, and its main `text`."""
    model = pages.sparkSession.sparkContext.broadcast(train())
    kept = [c for c in pages.columns if c not in ("html", "text")]
    pages = pages.select(*[F.col(f"`{c}`") for c in kept], F.col("html").cast("string").alias("html"))
    schema = pages.drop("html").withColumn("text", F.lit("")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                found = [Page(source or "") for source in part.column("html").to_pylist()]
                scores = model.value.scores(np.concatenate([page.features() for page in found]))
                ends = np.cumsum([len(page.tags) for page in found])
                texts = [page.text(choose(page.parents, s)) for page, s in zip(found, np.split(scores, ends[:-1]))]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(texts, pa.string())], [*kept, "text"])

    return pages.mapInArrow(run, schema)
