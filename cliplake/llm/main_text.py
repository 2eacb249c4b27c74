"""Main text of web pages.

A page is cut into flat text blocks. Each block is described by its own word
count and link density, those of its neighbours, and what its enclosing
elements say about it. A decision tree, trained on a small labelled table,
tells article blocks from menus, notices, adverts and other page furniture.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Comments, raw text elements, then any tag. Unclosed ones end with the page, so
# nothing is read twice. A quote counts only where an attribute's value begins.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg\b[^>]*/>"
    r"|<(script|style|noscript|template|textarea|select|svg|iframe|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:[^>=]|=\s*+(?:\"[^\"]*\"|'[^']*')?)*+)(?:>|\Z)",
    re.S | re.I,
)
_INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label link mark meta q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_ARTICLE = frozenset(("article", "main"))
_FURNITURE = frozenset("nav header footer aside form button menu dialog".split())
# Words in class, id or role that name page furniture. The first kind may also
# stand on an element around the whole article, the second kind never does.
_LAYOUT_NAME = re.compile(
    r"(?:^|[_-])(?:banner|breadcrumbs?|consent|cookies?|footer|header|masthead|menu|modal|nav(?:bar|igation)?|newsletter"
    r"|notice|popup|share|sidebar|social|subscribe)(?=$|[_-])",
    re.I,
)
_FOREIGN_NAME = re.compile(r"(?:^|[_-])(?:ads?|advert\w*|comments?|promo\w*|related|sponsor\w*|widget)(?=$|[_-])", re.I)
# Names that say what a page lacks or has elsewhere, and those of an article's own heading.
_OTHER_NAME = re.compile(
    r"(?:no|not|has|have|with|without|hide|hidden)[_-].*|(?:article|content|entry|post|story)[_-](?:header|banner)", re.I
)
_LAYOUT, _FOREIGN = 1, 2
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

FEATURES = ("words", "link_density", "words_before", "links_before", "words_after", "links_after", "furniture", "article")

# Labelled blocks: the features above in order, then 1 for article text. The
# first group comes from pages whose elements name their parts, the second from
# pages without such elements.
LABELLED = np.array(
    [
        # words, links, before, links, after, links, furniture, article, label
        (60, 0.0, 9, 0.0, 45, 0.0, 0, 1, 1),
        (45, 0.0, 60, 0.0, 3, 0.0, 0, 1, 1),
        (9, 0.0, 1, 1.0, 60, 0.0, 0, 1, 1),
        (3, 0.0, 45, 0.0, 12, 0.0, 0, 1, 1),
        (1, 0.0, 30, 0.0, 1, 0.0, 0, 1, 1),
        (6, 1.0, 40, 0.1, 50, 0.0, 0, 1, 1),
        (2, 0.5, 1, 1.0, 2, 0.0, 0, 1, 1),
        (12, 0.2, 3, 0.0, 0, 0.0, 0, 1, 1),
        (2, 0.0, 3, 0.0, 2, 0.0, 0, 1, 1),
        (1, 0.0, 2, 0.0, 9, 0.0, 0, 1, 1),
        (5, 0.4, 4, 0.0, 30, 0.0, 0, 1, 1),
        (3, 1.0, 6, 0.5, 7, 1.0, 0, 1, 1),
        (4, 1.0, 3, 1.0, 2, 0.0, 0, 1, 1),
        (1, 1.0, 0, 0.0, 1, 1.0, 1, 0, 0),
        (1, 1.0, 1, 1.0, 8, 0.0, 1, 0, 0),
        (8, 0.0, 1, 1.0, 9, 0.0, 1, 0, 0),
        (14, 0.0, 12, 0.2, 0, 0.0, 1, 0, 0),
        (40, 0.0, 2, 1.0, 35, 0.0, 1, 0, 0),
        (35, 0.1, 40, 0.0, 0, 0.0, 1, 0, 0),
        (10, 0.0, 50, 0.0, 40, 0.0, 1, 1, 0),
        (55, 0.0, 60, 0.0, 20, 0.0, 1, 1, 0),
        (2, 1.0, 60, 0.0, 1, 1.0, 1, 1, 0),
        (70, 0.0, 8, 0.0, 50, 0.0, 0, 0, 1),
        (50, 0.05, 70, 0.0, 30, 0.0, 0, 0, 1),
        (30, 0.1, 50, 0.05, 3, 1.0, 0, 0, 1),
        (18, 0.0, 50, 0.0, 40, 0.1, 0, 0, 1),
        (8, 0.0, 2, 1.0, 70, 0.0, 0, 0, 1),
        (5, 0.0, 45, 0.0, 55, 0.0, 0, 0, 1),
        (22, 0.0, 1, 1.0, 2, 1.0, 0, 0, 1),
        (2, 1.0, 0, 0.0, 2, 1.0, 0, 0, 0),
        (3, 1.0, 2, 1.0, 8, 0.0, 0, 0, 0),
        (12, 0.9, 3, 1.0, 10, 0.8, 0, 0, 0),
        (25, 0.8, 30, 0.1, 12, 0.9, 0, 0, 0),
        (4, 0.0, 3, 1.0, 5, 0.6, 0, 0, 0),
        (6, 0.3, 2, 1.0, 0, 0.0, 0, 0, 0),
        (5, 0.0, 4, 0.0, 3, 0.0, 0, 0, 0),
        (7, 0.5, 30, 0.1, 4, 1.0, 0, 0, 0),
    ]
)


@dataclass(frozen=True)
class Tree:
    """A node: ``feature <= limit`` goes to ``low``, the rest to ``high``; a leaf has a label."""

    label: bool
    feature: int = -1
    limit: float = 0.0
    low: Tree | None = None
    high: Tree | None = None

    def predict(self, rows: np.ndarray) -> np.ndarray:
        if self.low is None:
            return np.full(len(rows), self.label)
        out, low = np.empty(len(rows), bool), rows[:, self.feature] <= self.limit
        out[low], out[~low] = self.low.predict(rows[low]), self.high.predict(rows[~low])
        return out


def train(labelled: np.ndarray = LABELLED, depth: int = 5) -> Tree:
    """Grow a tree by least Gini impurity; ties go to the earlier feature and lower limit."""
    rows, labels = labelled[:, :-1], labelled[:, -1]
    leaf = Tree(bool(labels.mean() >= 0.5))
    if depth == 0 or labels.min() == labels.max():
        return leaf
    best = (np.inf, 0, 0.0)
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] <= limit
            impurity = sum(part.sum() * (1 - labels[part].mean()) * labels[part].mean() for part in (low, ~low))
            if impurity < best[0] - 1e-12:
                best = (impurity, feature, float(limit))
    if best[0] == np.inf:
        return leaf
    low = rows[:, best[1]] <= best[2]
    return Tree(leaf.label, best[1], best[2], train(labelled[low], depth - 1), train(labelled[~low], depth - 1))


def _named(attributes: str) -> int:
    """Which kind of page furniture an element's class, id or role names; 0 for none."""
    names = " ".join(next(filter(None, m), "") for m in _NAMES.findall(attributes)).split()
    names = [name for name in names if not _OTHER_NAME.fullmatch(name)]
    if any(map(_FOREIGN_NAME.search, names)):
        return _FOREIGN
    return _LAYOUT if any(map(_LAYOUT_NAME.search, names)) else 0


def text_blocks(page: str) -> tuple[list[str], np.ndarray]:
    """Flat text blocks of a page in order, and their features."""
    texts: list[str] = []
    about: list[tuple[int, float, int, int]] = []
    piece: list[str] = []
    linked: list[str] = []
    open_tags: list[tuple[str, bool, int, bool]] = []  # name, and what held before: furniture, named, article
    links, furniture, named, article = 0, False, 0, False

    def close_block() -> None:
        text = " ".join(html.unescape("".join(piece)).split())
        if text:
            words = text.count(" ") + 1
            in_links = len(html.unescape("".join(linked)).split())
            texts.append(text)
            about.append((words, min(1.0, in_links / words), int(furniture or named > 0), int(article)))
        piece.clear()
        linked.clear()

    def add(text: str) -> None:
        piece.append(text)
        if links:
            linked.append(text)

    at = 0
    for tag in _TOKEN.finditer(page):
        add(page[at : tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name in _INLINE:
            if name == "a":
                links = int(not tag[2])
                linked.append(" ")
            elif name == "br":
                add(" ")
            continue
        close_block()
        links = 0
        if tag[2]:
            for place in range(len(open_tags) - 1, -1, -1):
                if open_tags[place][0] == name:
                    _, furniture, named, article = open_tags[place]
                    del open_tags[place:]
                    break
        elif name not in _VOID and name not in ("p", "li", "td", "tr", "th", "option", "dd", "dt"):
            open_tags.append((name, furniture, named, article))
            if name in _ARTICLE and named == _LAYOUT:  # the name was that of a frame around the article
                named = 0
            if name in _FURNITURE and not (name == "header" and article):  # an article has a heading of its own
                furniture = True
            if name not in ("body", "html"):
                named = max(named, _named(tag[4] or ""))
            article = article or name in _ARTICLE
    add(page[at:])
    close_block()
    if not texts:
        return texts, np.zeros((0, len(FEATURES)))
    own = np.array(about, float)
    around = np.vstack([np.zeros(2), own[:, :2], np.zeros(2)])
    return texts, np.hstack([own[:, :2], around[:-2], around[2:], own[:, 2:]])


def extract_main_text(pages: DataFrame, column: str = "html", depth: int = 5) -> DataFrame:
    """``pages`` with ``text``: the article's blocks in page order, one per line.

    Blocks have character references decoded and white space reduced to single
    spaces. Where a page has an ``article`` or ``main`` element, text outside of
    it is left out. A NULL or empty page, or one without an article, has an
    empty text; repeated rows are all returned. Pages of any length are read
    whole, each tag once. An input column named ``text`` is replaced unless it
    holds the pages.
    """
    tree = train(depth=depth)
    result = "text" if column != "text" else "main_text"
    pages = pages.drop(result)

    def article(page: str | None) -> str:
        texts, features = text_blocks(page or "")
        if not texts:
            return ""
        keep = tree.predict(features)
        inside = features[:, FEATURES.index("article")] > 0
        if (keep & inside).any():
            keep &= inside
        return "\n".join(text for text, kept in zip(texts, keep) if kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                texts = pa.array([article(p.as_py()) for p in rows.column(column)], pa.string())
                yield pa.RecordBatch.from_arrays([*rows.columns, texts], [*rows.schema.names, result])

    return pages.mapInArrow(run, StructType([*pages.schema.fields, StructField(result, StringType())]))


def page_texts(spark, folder: str) -> DataFrame:
    """The article of every web page, without the page around it."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )
