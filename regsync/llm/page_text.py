"""Main text of web pages: boosted trees over DOM nodes, decoded from the top down.

Every block element of a page is described by its subtree (text, links, tags, sentence
marks), its tag and attribute tokens, its depth and its siblings. Gradient-boosted trees
say how likely it holds main text. The page is then decoded as a tree: a node that is
dropped drops all below it, and a node is kept only with its ancestors, so that choices
never contradict each other.

The trees are trained on a bounded sample of the pages themselves, whose paragraphs are
set into many layouts with known main parts.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from html import escape, unescape

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regsync.llm.common import read_table

#: Pages from which training layouts are made, layouts per page, and the size of the model.
TRAINING_PAGES = 200
LAYOUTS = 12
TREES, TREE_DEPTH = 15, 4

BLOCKS = set("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure "
             "footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot "
             "th thead tr ul".split())
EMPTY = {"hr"}
#: Tokens of tags, classes, ids and roles that name parts beside the main text, and the main text.
SIDE_WORDS = set("ad ads advert advertisement alert aside banner bar breadcrumb button comment comments consent "
                 "contact cookie cookies copyright dialog disclaimer disqus discussion footer form header login menu "
                 "modal nav navbar navigation newsletter notice pagination popup promo recommended related replies "
                 "reply respond search share sharing sidebar sidenav signup social sponsor sponsored subscribe tags "
                 "toolbar widget".split())
MAIN_WORDS = set("article articlebody body content entry main page post story text".split())

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)
    | <svg\b(?:[^>"'/]++|"[^"]*+"|'[^']*+'|/(?!>))*+/>
    | <(?P<raw>script|style|noscript|template|title|textarea|select|svg|iframe|object)\b.*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attrs>(?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*+)>
    | <[!?/a-z][^>]*(?:>|\Z)""", re.DOTALL | re.IGNORECASE | re.VERBOSE)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_MARKED = "data-main-text"
_MARKS = re.compile(r"[.!?,;:](?:\s|$)")


class Page:
    """The block elements of one page and its text blocks in page order."""

    def __init__(self, html: str):
        self.parents, self.tags, self.attrs = [-1], ["html"], [""]
        self.blocks: list[tuple[int, str, int]] = []  # (element, text, characters in links)
        self._at, self._written, self._links, self._in_link = 0, [], 0, False
        end = 0
        for token in _TOKEN.finditer(html):
            self._text(html[end:token.start()])
            end = token.end()
            if token["tag"]:
                self._tag(token["tag"].lower(), bool(token["end"]), token["attrs"])
        self._text(html[end:])
        self._flush()

    def _text(self, text: str) -> None:
        if text:
            self._written.append(unescape(text) if "&" in text else text)
            self._links += len(text) if self._in_link else 0

    def _flush(self) -> None:
        if text := " ".join("".join(self._written).split()):
            self.blocks.append((self._at, text, min(self._links, len(text))))
        self._written, self._links = [], 0

    def _tag(self, tag: str, closes: bool, attrs: str) -> None:
        if tag not in BLOCKS:
            if tag == "a":
                self._in_link = not closes
            elif tag in ("br", "img", "input"):
                self._written.append(" ")
            return
        self._flush()
        self._in_link = False
        if closes:
            self._leave(tag)
            return
        if self.tags[self._at] == "p" or self.tags[self._at] == tag and tag in ("li", "td", "tr", "dd", "dt"):
            self._at = self.parents[self._at]  # these end where the next block begins
        self.parents.append(self._at)
        self.tags.append(tag)
        self.attrs.append(attrs)
        if tag not in EMPTY:
            self._at = len(self.tags) - 1

    def _leave(self, tag: str) -> None:
        at = self._at
        while at > 0 and self.tags[at] != tag:
            at = self.parents[at]
        if at > 0:
            self._at = self.parents[at]

    def features(self) -> np.ndarray:
        """One row per element."""
        n = len(self.tags)
        own = np.zeros((n, 5))  # characters, in links, sentence marks, blocks, elements
        own[:, 4] = 1
        for at, text, linked in self.blocks:
            own[at, :4] += len(text), linked, len(_MARKS.findall(text)), 1
        parents = np.array(self.parents)
        depth, place, children = np.zeros(n), np.zeros(n), np.zeros(n)
        side, main = np.zeros(n), np.zeros(n)
        for i, (parent, tag, attrs) in enumerate(zip(self.parents, self.tags, self.attrs)):
            words = {tag}
            if attrs:
                for found in _NAMES.findall(attrs):
                    words.update(re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", "".join(found)).lower()))
            side[i], main[i] = len(words & SIDE_WORDS), len(words & MAIN_WORDS)
            if parent >= 0:
                depth[i], place[i] = depth[parent] + 1, children[parent]
                children[parent] += 1
        total = own.copy()
        for i in range(n - 1, 0, -1):
            total[parents[i]] += total[i]
        above = np.maximum(parents, 0)
        chars = np.maximum(total[:, 0], 1)
        return np.column_stack([
            np.log1p(total[:, 0]), total[:, 1] / chars, 100 * total[:, 2] / chars, total[:, 0] / total[:, 4],
            total[:, 0] / chars[0], total[:, 0] / chars[above], own[:, 0] / chars, depth, place,
            children[above] - place, children, side, main, side[above], main[above],
            [tag in ("h1", "h2", "h3", "h4", "h5", "h6") for tag in self.tags], [tag == "p" for tag in self.tags]])

    def main_text(self, likely: np.ndarray) -> str:
        """The text blocks of the kept elements, where ``likely`` is each element's probability.

        Of all choices in which a kept element's ancestors are kept too, the likeliest is taken.
        """
        likely = np.clip(likely, 1e-6, 1 - 1e-6)
        keep, drop = np.log(likely), np.log1p(-likely)
        for i in range(len(likely) - 1, 0, -1):
            keep[self.parents[i]] += max(keep[i], drop[i])
            drop[self.parents[i]] += drop[i]
        kept = keep > drop
        for i in range(1, len(kept)):
            kept[i] &= kept[self.parents[i]]
        return "\n\n".join(text for at, text, _ in self.blocks if kept[at])


def layout(blocks: list[str], chance: random.Random) -> str:
    """A page with ``blocks`` as its main text, among parts that are none, in a layout drawn by ``chance``."""
    def name() -> str:
        """A name that says nothing, as many pages have."""
        return "".join(chance.choices("bcdfghjklmnpqrstvwxz", k=chance.randint(1, 4))) + str(chance.randint(0, 99))

    def links(texts: list[str], count: int) -> list[str]:
        return [f'<a href="#">{" ".join(t.split()[:chance.randint(1, 3)])}</a>' for t in (texts * count)[:count]]

    def extra(text: str) -> str:
        """What main texts hold besides paragraphs; it stands between or after them."""
        items = [f"<li>{t}</li>" for t in (links([text], chance.randint(1, 4)) if chance.random() < 0.5 else text.split(". "))]
        cells = [f"<tr><td>{t}</td><td>{len(t)}</td></tr>" for t in text.split(". ")]
        return chance.choice((f"<ul>{''.join(items)}</ul>", f"<ol>{''.join(items)}</ol>", f"<table>{''.join(cells)}</table>",
                              f"<blockquote>{text}</blockquote>", f"<p>{text} {links([text], 1)[0]}</p>"))

    def part(main: bool) -> str:
        tags = ("article", "main", "section", "div") if main else ("nav", "header", "footer", "aside", "form", "div")
        tag = chance.choice(tags)
        telling = chance.random() < 0.7
        word = chance.choice(sorted(MAIN_WORDS if main else SIDE_WORDS)) if telling else name()
        named = tag in ("div", "section") and chance.random() < 0.9 or chance.random() < 0.3
        attrs = f' {chance.choice(("class", "id"))}="{word}"' if named else ""
        texts = [escape(t) for t in (blocks if main else chance.choices(blocks, k=chance.randint(1, 4)))]
        if main:
            inner = f"<h1>{texts[0][:80]}</h1>" * (chance.random() < 0.7)
            inner += "".join(f"<p>{t}</p>" + (extra(t) if chance.random() < 0.15 else "") for t in texts)
            attrs += f" {_MARKED}"
        elif chance.random() < 0.5 or tag == "div" and not (telling and named):
            found = links(texts, chance.randint(1, 9))
            inner = "<ul>" + "".join(f"<li>{a}</li>" for a in found) + "</ul>" if chance.random() < 0.6 else " ".join(found)
        else:
            wrap = chance.choice(("<p>{}</p>", "{}", "<div>{}</div>"))
            inner = "".join(wrap.format(t) for t in texts)
        return f"<{tag}{attrs}>{inner}</{tag}>"

    before, after = ("".join(part(False) for _ in range(chance.randint(0, 4))) for _ in range(2))
    middle = part(True)
    if chance.random() < 0.4:
        middle = f"<div>{middle}{part(False)}</div>"
    return f"<html><body>{before}{middle}{after}</body></html>"


def training_nodes(pages: DataFrame, html: str = "html") -> DataFrame:
    """(features, label) of the elements of layouts made from a sample of ``pages``.

    The sample is the ``TRAINING_PAGES`` pages with the smallest hashes.
    """
    sample = pages.select(F.col(html).alias("html")).where("html IS NOT NULL").orderBy(F.xxhash64("html")).limit(TRAINING_PAGES)

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value in batch.column(0):
                blocks = [text for _, text, linked in Page(value.as_py()).blocks if not linked]
                chance = random.Random(len(value.as_py()))
                for _ in range(LAYOUTS if blocks else 0):
                    chance.shuffle(blocks)
                    page = Page(layout(blocks[:chance.randint(1, 12)], chance))
                    label = [_MARKED in attrs for attrs in page.attrs]
                    for i, parent in enumerate(page.parents[1:], 1):
                        label[i] |= label[parent]
                    for i in range(len(label) - 1, 0, -1):
                        label[page.parents[i]] |= label[i]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(list(page.features()), pa.list_(pa.float64())), pa.array(np.array(label, float))],
                        ["features", "label"])

    return sample.mapInArrow(make, "features array<double>, label double")


class BoostedTrees:
    """A trained model as arrays, so that a worker scores many elements at once."""

    def __init__(self, trees: list[tuple[float, np.ndarray]]):
        self.trees = trees

    @classmethod
    def train(cls, nodes: DataFrame) -> BoostedTrees:
        """Fit on (features, label); without any rows nothing is likely."""
        nodes = nodes.cache()
        try:
            if nodes.isEmpty():
                return cls([])
            fitted = GBTClassifier(maxIter=TREES, maxDepth=TREE_DEPTH, stepSize=0.3, seed=7).fit(
                nodes.select(array_to_vector("features").alias("features"), "label"))
            return cls([(w, cls._flat(t._call_java("rootNode"))) for w, t in zip(fitted.treeWeights, fitted.trees)])
        finally:
            nodes.unpersist()

    @staticmethod
    def _flat(root) -> np.ndarray:
        """Rows of (feature or -1, threshold or value, left, right), the root first."""
        rows, waiting = [[0.0] * 4], [(root, 0)]
        while waiting:
            node, at = waiting.pop()
            if node.subtreeDepth() == 0:
                rows[at] = [-1.0, node.prediction(), at, at]
                continue
            left = len(rows)
            rows += [[0.0] * 4, [0.0] * 4]
            rows[at] = [node.split().featureIndex(), node.split().threshold(), left, left + 1]
            waiting += [(node.leftChild(), left), (node.rightChild(), left + 1)]
        return np.array(rows)

    def likely(self, features: np.ndarray) -> np.ndarray:
        """The probability of main text for each row of ``features``."""
        total, rows = np.zeros(len(features)), np.arange(len(features))
        for weight, tree in self.trees:
            at = np.zeros(len(features), dtype=int)
            for _ in range(TREE_DEPTH):
                feature = tree[at, 0].astype(int)
                right = features[rows, feature] > tree[at, 1]
                at = np.where(right, tree[at, 3], tree[at, 2]).astype(int)
            total += weight * tree[at, 1]
        return 1 / (1 + np.exp(-2 * total)) if self.trees else total


def extract_text(pages: DataFrame, model: BoostedTrees, html: str = "html", text: str = "text") -> DataFrame:
    """Add the main text of each whole page as column ``text``.

    White space inside a block becomes one space, and blocks are joined by two line
    breaks. A null page, or one without main text, gives an empty text. Other columns
    except ``html`` pass; an existing column ``text`` is replaced.
    """
    fields = [f for f in pages.schema if f.name not in (html, text)]
    names = [f.name for f in fields]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                parsed = [Page(value.as_py() or "") for value in batch.column(html)]
                features = [page.features() for page in parsed]
                ends = np.cumsum([len(f) for f in features])
                likely = np.split(model.likely(np.concatenate(features)), ends[:-1])
                texts = [page.main_text(p) for page, p in zip(parsed, likely)]
                yield pa.RecordBatch.from_arrays([*map(batch.column, names), pa.array(texts, pa.string())], [*names, text])

    schema = [f"`{f.name}` {f.dataType.simpleString()}" for f in fields] + [f"`{text}` string"]
    return pages.select(*(F.col(f"`{n}`") for n in (*names, html))).mapInArrow(apply, ", ".join(schema))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, root, "pages").select("page_id", "url", "html")
    model = BoostedTrees.train(training_nodes(pages))
    return extract_text(pages, model).withColumn("n_chars", F.length("text").cast("long"))
