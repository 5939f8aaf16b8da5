"""Extracts the main text of web pages with boosted trees over DOM elements.

Every element gets features of its subtree (text, link share, density), its
place (depth, siblings) and its names (tag, class, id and role words, and those
of its ancestors).  Gradient-boosted trees give the odds that the element holds
main text, and a decoding over the tree picks the likeliest choice in which
nothing is kept below an element that is dropped.

The trees learn from the pages themselves: where a page marks its parts with
elements such as ``article`` and ``nav``, those marks are the labels.  Each
sampled page is also laid out anew, with plain ``div`` elements under common
class names and with sidebars, notices, forms and comments around the article,
so that the model does not lean on one way to write a page.  Where no page has
such marks, the longer texts of the pages serve as articles for new layouts.

Null pages have an empty text.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html import escape

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.llm.dom import Page, blocks, parse
from clicktide.worker import ship_by_value

ship_by_value(__name__)

MAIN = ("<article>", "<main>")
#: Common class names of the parts of a page around its article, and of the article itself.
PARTS = {
    "main": "content main post article entry story text body",
    "menu": "nav menu navbar breadcrumb links toc",
    "header": "header masthead banner top logo",
    "footer": "footer copyright bottom legal imprint",
    "sidebar": "sidebar aside widget related popular tags",
    "notice": "cookie consent notice alert newsletter subscribe",
    "advert": "ad ads advert sponsored promo",
    "comments": "comments comment reply discussion respond",
    "form": "form search login signup",
    "share": "share social follow",
}
TAGS = {"menu": "nav", "header": "header", "footer": "footer", "sidebar": "aside", "main": "article", "form": "form"}
BOILERPLATE = frozenset(f"<{tag}>" for part, tag in TAGS.items() if part != "main") | frozenset(
    w for part, names in PARTS.items() if part != "main" for w in names.split()
)


@dataclass(frozen=True)
class Model:
    """``names``: evidence of each tag and attribute word; ``trees``: arrays of a boosted ensemble."""

    names: dict[str, float]
    trees: list[tuple[float, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]


def labels(page: Page) -> list[bool]:
    """Whether each element holds main text by the page's own marks."""
    inside = [False] * len(page.elements)
    for i, e in enumerate(page.elements[1:], 1):
        if BOILERPLATE.isdisjoint(e.names):
            inside[i] = inside[e.parent] or any(n in e.names for n in MAIN)
    for i in range(len(inside) - 1, 0, -1):
        if inside[i]:
            inside[page.elements[i].parent] = True
    return inside


def name_evidence(pages: list[Page], answers: list[list[bool]]) -> dict[str, float]:
    """Log odds of main text for each name on elements, smoothed."""
    counts = defaultdict(Counter)
    for page, answer in zip(pages, answers):
        for e, main in zip(page.elements, answer):
            for name in set(e.names):
                counts[name][main] += 1
    return {n: math.log((c[True] + 1) / (c[False] + 1)) for n, c in counts.items() if sum(c.values()) >= 3}


def features(page: Page, names: dict[str, float]) -> np.ndarray:
    """One row per element."""
    elements, n = page.elements, len(page.elements)
    own, linked, before = [0] * n, [0] * n, [0] * n
    seen = 0
    for i, piece, _ in page.runs:
        size = len(piece.strip())
        own[i] += size
        linked[i] += size * (elements[i].tag == "a")
        before[i] = before[i] or seen
        seen += size
    total, links, below = own[:], linked[:], [1] * n
    for i in range(n - 1, 0, -1):
        p = elements[i].parent
        total[p] += total[i]
        links[p] += total[i] if elements[i].tag == "a" else links[i]
        below[p] += below[i]
        before[p] = min(before[p] or before[i], before[i] or before[p])
    siblings = defaultdict(int)
    for i in range(1, n):
        siblings[elements[i].parent] += total[i]
    worst, best, out = [0.0] * n, [0.0] * n, []
    for i, e in enumerate(elements):
        evidence = [names.get(x, 0.0) for x in e.names] or [0.0]
        parent = max(e.parent, 0)
        worst[i], best[i] = min(worst[parent], *evidence), max(best[parent], *evidence)
        count = elements[parent].children or 1
        out.append(
            (
                e.depth, math.log1p(total[i]), math.log1p(own[i]), links[i] / (total[i] + 1), total[i] / below[i],
                math.log1p(below[i]), e.nth / count, math.log1p(count), total[i] / (siblings[e.parent] + 1),
                before[i] / (seen + 1), total[i] / (seen + 1), min(evidence), max(evidence), worst[parent], best[parent],
            )
        )
    return np.array(out, np.float64)


def content_part(text: str, chance: random.Random) -> str:
    """``text`` as one part of an article: mostly a paragraph, else a heading, a list, links or a table."""
    text, kind = escape(text), chance.random()
    if kind < 0.7:
        return f"<p>{text}</p>"
    if kind < 0.8:
        return f'<h2 id="{chance.choice(sorted(BOILERPLATE)).strip("<>")}">{text[:60]}</h2>'
    if kind < 0.9:
        return "<ul>" + "".join(f'<li><a href="/x">{text[i : i + 30]}</a></li>' for i in (0, 30, 60)[: chance.randint(1, 3)]) + "</ul>"
    if kind < 0.95:
        return f"<ol><li>{text}</li><li>{text[:80]}</li></ol>"
    return f"<table><tr><th>{text[:20]}</th><td>{text[:40]}</td></tr><tr><td>1</td><td>{text[20:50]}</td></tr></table>"


def enriched(html: str, chance: random.Random, others: list[str]) -> str:
    """The page with a few more parts between the paragraphs of its article."""
    article = re.search(r"(?is)<(article|main)[\s>].*</\1>", html)
    places = [m.end() for m in re.finditer(r"(?i)</(?:p|h1)>", html) if article and article.start() < m.start() < article.end()]
    for at in sorted(chance.sample(places, min(3, len(places))), reverse=True):
        html = html[:at] + "".join(content_part(chance.choice(others), chance) for _ in range(3)) + html[at:]
    return html


def relaid(page: Page, chance: random.Random, others: list[str]) -> str | None:
    """The page's main text in another layout, amid parts filled with short texts of ``others``."""
    main = blocks(page, labels(page)).split("\n")
    if not main[0] or not others:
        return None

    def part(kind: str, content: str) -> str:
        if kind in TAGS and chance.random() < 0.3:
            return f"<{TAGS[kind]}>{content}</{TAGS[kind]}>"
        names = " ".join(chance.sample(PARTS[kind].split(), chance.randint(1, 2)))
        return f'<div {chance.choice(("class", "id"))}="{names}">{content}</div>'

    def filler(kind: str) -> str:
        lines = [escape(chance.choice(others)) for _ in range(chance.randint(1, 6))]
        if kind in ("menu", "sidebar", "share", "footer") and chance.random() < 0.7:
            return "<ul>" + "".join(f'<li><a href="/x">{x[:30]}</a></li>' for x in lines) + "</ul>"
        return "".join(f"<p>{x}</p>" for x in lines)

    around = [k for k in PARTS if k != "main" and chance.random() < 0.6]
    split = [k for k in around if k not in ("footer", "comments") and chance.random() < 0.6]
    article = part("main", f"<h1>{escape(main[0])}</h1>" + "".join(content_part(x, chance) for x in main[1:]))
    rest = [part(k, filler(k)) for k in around if k not in split]
    body = "".join([*(part(k, filler(k)) for k in split), article, *rest])
    return f"<html><body>{f'<div>{body}</div>' if chance.random() < 0.4 else body}</body></html>"


def as_article(page: Page) -> Page | None:
    """The page's longer texts as a marked article under its first text."""
    texts = [x for x in blocks(page, [True] * len(page.elements)).split("\n") if x]
    if not texts:
        return None
    usual = sum(map(len, texts)) / len(texts)
    body = "".join(f"<p>{escape(x)}</p>" for x in texts if len(x) >= usual)
    return parse(f"<html><body><article><h1>{escape(texts[0][:100])}</h1>{body}</article></body></html>")


def _exported(model) -> list[tuple]:
    """Weight, and feature, threshold, children and value of every node, of each tree."""
    out = []
    for tree, weight in zip(model.trees, model.treeWeights):
        rows: list[list[float]] = []

        def add(node) -> int:
            at = len(rows)
            rows.append([-1, 0.0, at, at, node.prediction()])
            if node.subtreeDepth():
                rows[at][:2] = node.split().featureIndex(), node.split().threshold()
                rows[at][2:4] = add(node.leftChild()), add(node.rightChild())
            return at

        add(tree._call_java("rootNode"))
        table = np.array(rows)
        out.append((weight, table[:, 0].astype(int), table[:, 1], table[:, 2:4].astype(int), table[:, 4]))
    return out


def learn(pages: DataFrame, sample_pages: int = 300, trees: int = 12, depth: int = 4, seed: int = 5) -> Model:
    """Fit the trees on about ``sample_pages`` pages that mark their main text and new layouts of each."""

    def sampled(rows: DataFrame) -> list[str]:
        share = min(1.0, sample_pages / max(1, rows.count()))
        found = rows.sample(share, seed).limit(2 * sample_pages).collect() or rows.limit(sample_pages).collect()
        return [r["html"] for r in found]

    filled = pages.select("html").where("html is not null")
    found = sampled(filled.where(F.col("html").rlike("(?i)<(?:article|main)[\\s/>]"))) or sampled(filled)
    parsed = [parse(html) for html in found]
    chance = random.Random(seed)
    others = [x[:300] for page in parsed for x in blocks(page, [True] * len(page.elements)).split("\n") if x]
    own_marks = [any(n in e.names for e in page.elements for n in MAIN) for page in parsed]
    marked = [page for page, own in zip(parsed, own_marks) if own]
    if not marked:
        marked = [article for page in parsed if (article := as_article(page))]
    new = [relaid(page, chance, others) for page in marked for _ in range(2)]
    marked += [parse(enriched(html, chance, others)) for html, own in zip(found, own_marks) if own and others]
    relabelled = [parse(html) for html in new if html]
    for page in relabelled:  # a main part under a class name is main too
        for e in page.elements:
            if e.tag == "div" and BOILERPLATE.isdisjoint(e.names) and set(PARTS["main"].split()) & set(e.names):
                e.names += MAIN[:1]
    answers = [labels(page) for page in marked + relabelled]
    for page in relabelled:
        for e in page.elements:
            if e.tag == "div":
                e.names = tuple(n for n in e.names if n not in MAIN)
    if not answers:
        return Model({}, [])
    evidence = name_evidence(marked + relabelled, answers)
    rows = [
        (row, float(main))
        for page, answer in zip(marked + relabelled, answers)
        for row, main in zip(features(page, evidence).tolist(), answer)
    ]
    frame = pages.sparkSession.createDataFrame(rows, "row array<double>, label double").coalesce(1)
    frame = frame.select(array_to_vector("row").alias("features"), "label")
    model = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=seed, cacheNodeIds=False).fit(frame)
    return Model(evidence, _exported(model))


def log_odds(model: Model, x: np.ndarray) -> np.ndarray:
    """Log odds of main text for each row of features; without trees all of it is main text."""
    if not model.trees:
        return np.ones(len(x))
    total = np.zeros(len(x))
    for weight, feature, threshold, children, value in model.trees:
        at = np.zeros(len(x), int)
        for _ in range(32):
            inner = feature[at] >= 0
            if not inner.any():
                break
            right = x[np.arange(len(x)), feature[at]] > threshold[at]
            at = np.where(inner, children[at, right.astype(int)], at)
        total += weight * value[at]
    return 2 * total


def decode(page: Page, odds: list[float]) -> list[bool]:
    """The likeliest choice of kept elements in which each has a kept parent; the root is always kept."""
    gain = list(odds)
    for i in range(len(gain) - 1, 0, -1):
        if gain[i] > 0:
            gain[page.elements[i].parent] += gain[i]
    kept = [True] * len(gain)
    for i in range(1, len(gain)):
        kept[i] = kept[page.elements[i].parent] and gain[i] > 0
    return kept


def main_text(pages: DataFrame, model: Model) -> DataFrame:
    """page_id, url and text of every page."""
    shared = pages.sparkSession.sparkContext.broadcast((model.names, model.trees))
    kinds = {c: pages.schema[c].dataType.simpleString() for c in ("page_id", "url")}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Model(*shared.value)
        for whole in batches:
            for at in range(0, len(whole), 200):
                batch = whole.slice(at, 200)
                parsed = [parse(html or "") for html in batch["html"].to_pylist()]
                x = [features(page, model.names) for page in parsed]
                odds = np.split(log_odds(model, np.concatenate(x)), np.cumsum([len(rows) for rows in x])[:-1])
                texts = [blocks(page, decode(page, o.tolist())) for page, o in zip(parsed, odds)]
                columns = [batch["page_id"], batch["url"], pa.array(texts, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text"])

    schema = f"page_id {kinds['page_id']}, url {kinds['url']}, text string"
    return pages.select("page_id", "url", "html").mapInArrow(run, schema)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return main_text(pages, learn(pages)).withColumn("n_chars", F.char_length("text").cast("long"))
