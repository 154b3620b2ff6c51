"""Main text of web pages: flat text blocks, kept or dropped by a small decision tree.

A page is cut into blocks at its block-level tags. Each block is described by its number of
words and share of linked words, those of its neighbours, and the kind of section it
stands in. A tree grown from small tables of labelled blocks and pages decides which ones
belong to the article.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sievekit.session import read_table

# Sections by what they hold: an article, something beside it, or not known.
ASIDE, PLAIN, ARTICLE = -1, 0, 1
ARTICLE_TAGS = frozenset("article main".split())
ASIDE_TAGS = frozenset("nav footer aside form dialog menu button select iframe object head".split())
SECTION_TAGS = frozenset("article aside body details div dl fieldset figure footer form head header html li main menu nav ol "
                         "section table td th tr ul dialog button select iframe object".split())
BLOCK_TAGS = SECTION_TAGS | frozenset("address blockquote br caption dd dt figcaption h1 h2 h3 h4 h5 h6 hr legend "
                                      "option p pre summary tbody tfoot thead title".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Names in a class, id or role that mark menus, adverts, notices, sidebars and reader comments. A name
# is read from its start, as "has-sidebar" and "content-sidebar-wrap" mark what stands beside a sidebar.
ASIDE_NAMES = re.compile(
    r"(?<!\S)(?:(?!(?:has|with|without|no|content|layout)-)[^\s-]*+-)*"
    r"(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notice|alert|popup|modal|newsletter|"
    r"subscribe|sidebar|side-?bar|widget|(?P<others>related|recommended|comments?|disqus|repl(?:y|ies))|menu|nav\w*|"
    r"breadcrumbs?|footer|header|masthead|social|share|sharing|login|search|toolbar|complementary|contentinfo)(?![a-z])")

# Comments, the contents of elements that hold no text, and single tags.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|math|canvas)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?][^>]*>", re.I | re.S)
_NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)

# Labelled blocks: words, linked share in %, the same of the block before and after, section, kept.
LABELLED_BLOCKS = """
60 0 45 0 80 0 1 1
3 0 60 0 40 0 1 1
1 0 0 0 90 0 1 1
12 0 0 0 70 0 1 1
9 100 50 0 60 0 1 1
200 2 12 0 150 0 1 1
6 50 30 0 0 0 1 1
1 0 3 0 2 0 1 1
5 0 1 100 30 0 1 1
14 0 1 100 120 0 1 1
2 0 200 0 1 100 1 1
35 10 20 0 1 100 1 1
1 100 1 100 1 100 1 1
2 100 30 0 4 100 1 1
8 0 6 0 4 0 1 1
90 0 90 0 11 0 1 1
4 0 100 0 0 0 1 1
22 45 9 0 3 0 1 1
17 0 20 90 6 0 1 1
3 0 0 0 0 0 1 1
25 0 1 100 9 0 -1 0
80 0 1 100 40 0 -1 0
1 100 1 100 1 100 -1 0
1 100 0 0 2 100 -1 0
11 0 60 0 0 0 -1 0
150 5 80 0 90 0 -1 0
4 25 70 0 0 0 -1 0
60 0 45 0 80 0 -1 0
30 0 0 0 12 0 -1 0
12 0 200 0 30 0 -1 0
45 0 50 0 60 0 0 1
120 1 8 0 90 0 0 1
30 10 90 0 70 0 0 1
18 0 60 0 45 0 0 1
14 0 0 0 0 0 0 1
9 0 0 0 120 0 0 1
5 0 80 0 95 0 0 1
1 100 1 100 1 100 0 0
2 100 1 100 3 100 0 0
4 100 3 100 30 0 0 0
6 90 5 95 4 100 0 0
25 80 10 90 12 85 0 0
7 0 2 100 3 100 0 0
3 0 1 100 0 0 0 0
5 0 4 60 0 0 0 0
8 60 90 0 3 100 0 0
2 0 0 0 1 100 0 0
"""
# Labelled pages without article tags: the words of each block, /linked share in %, + if kept.
LABELLED_PAGES = """
1/100 1/100 2/100 1/100 7+ 30+ 28+ 33+ 30+ 31+ 2/100 3/100 1/100 5
12/100 90+ 120+ 75+ 14/100
25/100 60+ 45+ 52+ 30/100 6
40/90 150+ 8+ 110+ 6+ 95+ 20/95
3 2/100 2/100 2/100 5+ 18+ 22+ 19+ 25+ 17+ 4/100 6/100 5/100
6+ 30+ 30+ 30+ 30+
30+ 30+ 30+
9+ 14+ 11+ 8+ 12+ 21+ 9+ 13+
200+ 180+ 5+ 160+
1/100 1/100 42+ 38/10+ 36/25+ 41/5+ 7/100 8/100 9/100
1/100 3/100 8+ 4+ 55+ 20+ 12+ 35+ 4/100 1/100 7
2 1/100 1/100 3 1/100 1/100 70+ 65+ 3 2/100 2/100 4 1/100
8/100 7/100 9/100 6/100 8/100 10/100
15/80 26+ 24/30+ 27+ 29+ 18/75 12/60
60/100 35+ 40+ 55/85 9
2/100 16+ 18+ 15+ 20+ 2/100
1/100 48+ 1/100
4/50 3/100 10+ 23+ 6+ 26+ 5+ 29+ 3/60 2/100 8
5/100 3 4/100 2 6/100 4 5/100
100/95 80/90 300+ 250/3+ 45/100
"""


class Block(NamedTuple):
    text: str
    words: int
    linked: float
    section: int


def text_blocks(page: str) -> list[Block]:
    """Cut a page into its non-empty text blocks; white space inside a block becomes one space."""
    blocks: list[Block] = []
    parts: list[str] = []
    linked, in_link, open_tags, at = 0, False, [("", PLAIN, "")], 0

    def close() -> None:
        nonlocal linked
        words = html.unescape("".join(parts)).split()
        if words:
            blocks.append(Block(" ".join(words), len(words), min(linked, len(words)), open_tags[-1][1]))
        parts.clear()
        linked = 0

    def add(piece: str) -> None:
        nonlocal linked
        if piece:
            parts.append(piece)
            if in_link:
                linked += len(piece.split())

    for mark in MARKUP.finditer(page):
        add(page[at:mark.start()])
        at = mark.end()
        name = (mark[3] or "").lower()
        if name == "a":
            in_link = not mark[2]
        if name not in BLOCK_TAGS:
            continue
        close()
        if name in VOID_TAGS or name not in SECTION_TAGS:
            if name == "title" and not mark[2]:
                open_tags.append((name, ASIDE, ""))
            elif name == "title" and open_tags[-1][0] == name:
                open_tags.pop()
            continue
        if mark[2]:
            # A closing tag ends its own section and whatever was left open inside it.
            for depth in range(len(open_tags) - 1, 0, -1):
                if open_tags[depth][0] == name:
                    del open_tags[depth:]
                    break
            continue
        # Tags that may still start an article in here, where only a name or a form speaks against it.
        parent, section, starters = open_tags[-1]
        names = " ".join(filter(None, (v for m in _NAMED.findall(mark[4]) for v in m))).lower().replace("_", "-")
        named = [] if name in ("html", "body", *ARTICLE_TAGS) else list(ASIDE_NAMES.finditer(names))
        if _HIDDEN.search(mark[4]) or (name in ASIDE_TAGS and name != "form") or (name == "header" and section != ARTICLE):
            section, starters = ASIDE, ""
        elif name in ARTICLE_TAGS:
            if section != ASIDE or (name in starters and (name == "main" or not ASIDE_NAMES.search(names))):
                section = ARTICLE
        elif named or (name == "form" and parent not in ("", "html", "body")):
            if section != ASIDE:
                # Articles among comments or related texts, or within an article, are not the page's own.
                others = any(m["others"] for m in named) or any(tag[0] == "article" for tag in open_tags)
                section, starters = ASIDE, "main" if others else "main article"
            elif any(m["others"] for m in named):
                starters = starters.replace("article", "")
        if name == "body":
            open_tags[1:] = [tag for tag in open_tags[1:] if tag[0] == "html"]
            section, starters = PLAIN, ""
        open_tags.append((name, section, starters))
    add(page[at:])
    close()
    return blocks


def block_features(blocks: list[Block]) -> np.ndarray:
    """Words and linked share (in %) of each block, the one before and the one after, and its section."""
    own = np.array([(b.words, 100 * b.linked / b.words) for b in blocks], float).reshape(-1, 2)
    padded = np.vstack([np.zeros((1, 2)), own, np.zeros((1, 2))])
    return np.hstack([own, padded[:-2], padded[2:], np.array([[b.section] for b in blocks], float).reshape(-1, 1)])


def grow_tree(rows: np.ndarray, labels: np.ndarray):
    """A decision tree as nested ``(feature, limit, at most, above)``; a leaf is its share of label 1.

    Each split is the one that lowers the Gini impurity most.
    """
    if len(set(labels)) < 2 or len(np.unique(rows, axis=0)) < 2:
        return float(labels.mean())
    impurity = lambda y: len(y) * y.mean() * (1 - y.mean()) if len(y) else 0.0
    splits = []
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] <= limit
            splits.append((impurity(labels[low]) + impurity(labels[~low]), -feature, limit))
    _, feature, limit = min(splits)
    low = rows[:, -feature] <= limit
    return -feature, limit, grow_tree(rows[low], labels[low]), grow_tree(rows[~low], labels[~low])


def tree_share(tree, row: np.ndarray) -> float:
    while isinstance(tree, tuple):
        feature, limit, low, high = tree
        tree = low if row[feature] <= limit else high
    return tree


def page_examples(pages: str) -> np.ndarray:
    """Labelled blocks from a table of pages, one per line.

    Each block is an example for three sections: an article keeps it, an aside drops it, and
    only where the section is not known does its label count.
    """
    rows = []
    for page in pages.strip().splitlines():
        cells = [re.fullmatch(r"(\d+)(?:/(\d+))?(\+?)", cell).groups() for cell in page.split()]
        for section in (ASIDE, PLAIN, ARTICLE):
            blocks = [Block("", int(words), int(words) * int(linked or 0) / 100, section) for words, linked, _ in cells]
            labels = [[section == ARTICLE or (section == PLAIN and kept == "+")] for *_, kept in cells]
            rows.append(np.hstack([block_features(blocks), labels]))
    return np.vstack(rows)


def trained_tree(table: str = LABELLED_BLOCKS, pages: str = LABELLED_PAGES):
    """Grow the tree from a table of labelled blocks, one per line, the label last, and labelled pages."""
    rows = np.vstack([np.array([line.split() for line in table.strip().splitlines()], float), page_examples(pages)])
    return grow_tree(rows[:, :-1], rows[:, -1])


def main_text(page: str, tree) -> str:
    """Text of the blocks that belong to the article, in page order, joined by line ends."""
    blocks = text_blocks(page)
    return "\n".join(b.text for b, row in zip(blocks, block_features(blocks)) if tree_share(tree, row) > 0.5)


def extract_main_text(pages: DataFrame, tree=None) -> DataFrame:
    """Replace ``html`` by the page's main ``text`` and its length ``n_chars`` in code points.

    Null and empty pages, and pages without an article, have an empty text. Other columns are
    carried along; columns already named ``text`` or ``n_chars`` are replaced.
    """
    tree = tree or trained_tree()
    pages = pages.drop("text", "n_chars")
    kept = [c for c in pages.columns if c != "html"]
    schema = ", ".join([*(f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in kept), "text string"])

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [main_text(page or "", tree) for page in batch["html"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(found, pa.string())], [*kept, "text"])

    return pages.mapInArrow(texts, schema).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
