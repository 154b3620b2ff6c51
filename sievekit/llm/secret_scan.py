"""Secrets in text: broad candidates, then a random forest that removes false alarms.

Any long run of key-like characters with a digit is a candidate, and so is any run of four or
more after a credential's name or with the prefix of a known kind of key. A forest trained on labelled
findings judges it by its length, the changes between kinds of characters, how much of it
dictionary words cover, the path of its document and the words around it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_\-])(?=[A-Za-z+/_\-]*[0-9])[A-Za-z0-9+/_\-]{12,}={0,2}")
# Runs that need neither a digit nor twelve characters, as what stands before or begins them tells enough.
# After a name, a value in quotes reaches to the closing quote. Without quotes it may hold symbols too, but ends
# before the next field of a query string and before the marks that end a sentence.
NAMED_CANDIDATE = re.compile(
    r"""(?:key|token|secret|passw(?:or)?d|passphrase|pwd|pass|credentials?|auth(?:orization)?|private)["']?\s*+[:=]>?\s*+"""
    r"""(?:["'](?:(?:bearer|basic)\s++)?([^\s"']{4,})(?=["'])"""
    r"""|["']?(?:(?:bearer|basic)\s++)?([^\s"'<>,;()\[\]{}&]*(?:&(?!\w+=)[^\s"'<>,;()\[\]{}&]*)*(?<![.:!?&])))"""
    r"""|(?<![a-z0-9+/_\-])((?:akia|asia|aiza|gh[oprsu]_|github_pat_|glpat-|xox[abprs]-|sk[-_]|eyj)[a-z0-9+/_\-]{8,}={0,2})""",
    re.I | re.A)
NAMED_LENGTH = 4
CONTEXT = 40
_WORD = re.compile(r"[^\W\d_]+")
_RUNS = re.compile(r"[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+")
# Words that name a credential, and words that name other long identifiers.
SECRET_WORDS = frozenset("api apikey auth bearer credential credentials key passwd password private pwd secret token".split())
HARMLESS_WORDS = frozenset("checksum commit digest etag example hash id isbn md5 revision sha sha1 sha256 uuid version".split())
HARMLESS_PATHS = frozenset("doc docs example examples fixture fixtures sample samples test tests".split())


def features(text: str, before: str, after: str, path: str, dictionary: frozenset[str]) -> list[float]:
    """Numbers that describe one candidate and its surroundings."""
    n, runs = len(text), _RUNS.findall(text)
    letters = _WORD.findall(text.lower())
    covered = sum(len(w) for w in letters if w in dictionary)
    near = _WORD.findall(before.lower())[-2:]
    behind = _WORD.findall(after.lower())[:1]
    folders = set(_WORD.findall(path.lower()))
    return [n, (len(runs) - 1) / n, sum(c.isdigit() for c in text) / n, sum(c.isupper() for c in text) / n,
            len(set(text)) / n, len({text[k:k + 2] for k in range(n - 1)}) / n, covered / n,
            max(map(len, letters), default=0), any(w in SECRET_WORDS for w in near), any(w in HARMLESS_WORDS for w in near),
            any(w in HARMLESS_WORDS for w in behind), before.rstrip(" \"'")[-1:] in ("=", ":"), len(folders & HARMLESS_PATHS)]


class Forest:
    """A random forest of Gini trees, stored as flat arrays so that rows are judged together."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray, trees: int = 40, depth: int = 8, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.depth, self.trees = depth, []
        for _ in range(trees):
            drawn = rng.integers(0, len(rows), len(rows))
            nodes: list[list[float]] = []
            self._grow(rows[drawn], labels[drawn], depth, rng, nodes)
            self.trees.append(np.array(nodes, float))

    def _grow(self, rows, labels, depth, rng, nodes) -> int:
        at = len(nodes)
        nodes.append([0, np.inf, at, at, labels.mean()])
        if depth == 0 or labels.min() == labels.max():
            return at
        best = (np.inf, 0, 0.0)
        for feature in rng.choice(rows.shape[1], max(1, round(rows.shape[1] ** 0.5)), replace=False):
            order = np.argsort(rows[:, feature], kind="stable")
            values, hits = rows[order, feature], np.cumsum(labels[order])[:-1]
            low, cut = np.arange(1, len(labels)), np.flatnonzero(values[1:] > values[:-1])
            if len(cut):
                high, rest = len(labels) - low, labels.sum() - hits
                gini = hits * (1 - hits / low) + rest * (1 - rest / high)
                k = cut[np.argmin(gini[cut])]
                best = min(best, (gini[k], feature, (values[k] + values[k + 1]) / 2))
        if best[0] < np.inf:
            low = rows[:, best[1]] <= best[2]
            nodes[at][:4] = [best[1], best[2], self._grow(rows[low], labels[low], depth - 1, rng, nodes),
                             self._grow(rows[~low], labels[~low], depth - 1, rng, nodes)]
        return at

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Mean share of label 1 over the trees' leaves."""
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for nodes in self.trees:
            at = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                low = rows[every, nodes[at, 0].astype(np.int64)] <= nodes[at, 1]
                at = np.where(low, nodes[at, 2], nodes[at, 3]).astype(np.int64)
            total += nodes[at, 4]
        return total / len(self.trees)


def candidate_spans(text: str) -> list[tuple[int, int]]:
    """Start and end of every candidate in a text, in order; of two that overlap, the earlier or else longer one stays."""
    spans = [m.span() for m in CANDIDATE.finditer(text)]
    named = [m.span(m.lastindex) for m in NAMED_CANDIDATE.finditer(text) if len(m[m.lastindex]) >= NAMED_LENGTH]
    if not named:
        return spans
    kept: list[tuple[int, int]] = []
    for start, end in sorted({*spans, *named}, key=lambda span: (span[0], -span[1])):
        if not kept or start >= kept[-1][1]:
            kept.append((start, end))
    return kept


def find_candidates(docs: DataFrame) -> DataFrame:
    """Every candidate: ``doc_id``, ``start``, ``found``, the text ``before`` and ``after``, ``path``.

    ``docs`` has ``doc_id`` (long), ``text`` and ``path``; nulls count as empty.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(i, start, text[start:end], text[max(0, start - CONTEXT):start], text[end:end + CONTEXT], path or "")
                     for i, text, path in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "path")))
                     for start, end in candidate_spans(text or "")]
            columns = list(zip(*found)) if found else [[]] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 2 + [pa.string()] * 4)],
                ["doc_id", "start", "found", "before", "after", "path"])

    return docs.select(F.col("doc_id").cast("long"), "text", F.col("path").cast("string")).mapInArrow(
        rows, "doc_id long, start long, found string, before string, after string, path string")


def scan_secrets(docs: DataFrame, findings: DataFrame, max_findings: int = 20_000, dictionary_size: int = 20_000,
                 threshold: float = 0.5) -> DataFrame:
    """Secrets in ``docs``: ``doc_id``, ``start``, ``length`` (code points) and ``score``.

    ``findings`` are labelled examples with ``found``, ``before``, ``after``, ``path`` and
    ``is_secret`` (0 or 1). At most ``max_findings`` of them, those of smallest hash, train the
    forest; the dictionary holds the ``dictionary_size`` most frequent words around them. Both
    bounds hold for any corpus. The secrets themselves are not returned. Without findings of
    both labels nothing can be judged, and every candidate is returned with a score of null.
    """
    sample = (findings.where("found is not null and found != '' and is_secret in (0, 1)")
              .select("found", *(F.coalesce(c, F.lit("")).alias(c) for c in ("before", "after", "path")), "is_secret")
              .orderBy(F.xxhash64("found", "before", "after"), "found").limit(max_findings).collect())
    found = find_candidates(docs)
    if len({r.is_secret for r in sample}) < 2:
        return found.select("doc_id", "start", F.length("found").alias("length"), F.lit(None).cast("double").alias("score"))
    words: dict[str, int] = {}
    for row in sample:
        for word in _WORD.findall(f"{row.before} {row.after}".lower())[1:-1]:
            if len(word) > 3:
                words[word] = words.get(word, 0) + 1
    dictionary = frozenset(sorted(words, key=lambda w: (-words[w], w))[:dictionary_size])
    forest = Forest(np.array([features(*row[:4], dictionary) for row in sample], float),
                    np.array([row.is_secret for row in sample], float))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [batch[c].to_pylist() for c in ("found", "before", "after", "path")]
            rows = np.array([features(*row, dictionary) for row in zip(*texts)], float).reshape(len(batch), -1)
            scores = forest.score(rows) if len(batch) else np.zeros(0)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["start"], pa.array([len(t) for t in texts[0]], pa.int64()), pa.array(scores)],
                ["doc_id", "start", "length", "score"]).filter(pa.array(scores >= threshold))

    return found.mapInArrow(judge, "doc_id long, start long, length long, score double")
