"""Exact token counts of texts, from a byte-level BPE vocabulary compiled to transducers.

Two deterministic transducers read the text:

* The *splitter* reads kinds of characters and marks where the vocabulary's pattern cuts a
  text into pieces (words with the space before them, numbers, contractions, ...). A text is
  read in chunks side by side: each chunk first gives its state map (entry state -> exit
  state), a parallel prefix scan composes the maps, and with its true entry state each chunk
  then marks its cuts.
* The *merger* reads the bytes of one piece. Each of its transitions carries the number of
  tokens that the next byte adds (negative where it lets earlier tokens merge), so a piece
  costs one addition per byte. States and transitions are compiled when first needed.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers.pre_tokenizers import ByteLevel

from sievekit.llm.words import blocks
from sievekit.session import read_table

# Kinds of characters. The letters of the contractions 's 't 'm 'd 're 've 'll have their own.
LETTER, STMD, R, V, L, E, NUMBER, SPACE, WHITE, QUOTE, OTHER, END = range(12)
LETTERS = (LETTER, STMD, R, V, L, E)
# States of the splitter: what the piece read so far is.
(AT_START, IN_WORD, IN_NUMBER, IN_SIGNS, AFTER_QUOTE, AFTER_QUOTE_R, AFTER_QUOTE_V, AFTER_QUOTE_L, CONTRACTION,
 ONE_SPACE, ENDS_IN_SPACE, ONE_WHITE, ENDS_IN_WHITE) = range(13)
# Outputs of a transition: a piece starts at this character, or at the one before it.
CUT_HERE, CUT_BEFORE = 1, 2

CHUNK = 128
# Compiled states and counted pieces that a merger keeps; beyond that it starts afresh, which
# changes no count.
MAX_STATES, MAX_PIECES = 200_000, 1_000_000
BLOCK_BYTES = 8 << 20
# A longer text is read in parts of about this many characters.
PART_CHARS = 4 << 20


def _new_piece(kind: int) -> int:
    """The state after a piece has started with a character of this kind."""
    if kind in LETTERS:
        return IN_WORD
    return {NUMBER: IN_NUMBER, SPACE: ONE_SPACE, WHITE: ONE_WHITE, QUOTE: AFTER_QUOTE, OTHER: IN_SIGNS, END: AT_START}[kind]


def _split_step(state: int, kind: int) -> tuple[int, int]:
    """Next state and cuts when the splitter reads a character of ``kind``."""
    fresh = _new_piece(kind)
    if state == AT_START:
        return fresh, 0
    if state in (ONE_SPACE, ENDS_IN_SPACE, ONE_WHITE, ENDS_IN_WHITE) and kind != END:
        if kind in (SPACE, WHITE):
            return (ENDS_IN_SPACE if kind == SPACE else ENDS_IN_WHITE), 0
        # The last white space stands alone, or leads the next piece if it is a space.
        cut = CUT_BEFORE if state in (ENDS_IN_SPACE, ENDS_IN_WHITE) else 0
        if state in (ONE_SPACE, ENDS_IN_SPACE):
            return (IN_SIGNS if kind == QUOTE else fresh), cut
        return fresh, cut | CUT_HERE
    if state == AFTER_QUOTE:
        waiting = {STMD: CONTRACTION, R: AFTER_QUOTE_R, V: AFTER_QUOTE_V, L: AFTER_QUOTE_L, QUOTE: IN_SIGNS, OTHER: IN_SIGNS}
        if kind in waiting:
            return waiting[kind], 0
    if state in (AFTER_QUOTE_R, AFTER_QUOTE_V, AFTER_QUOTE_L):
        if kind == (L if state == AFTER_QUOTE_L else E):
            return CONTRACTION, 0
        # No contraction after all: the quote stands alone and its letter starts a word.
        return fresh, CUT_BEFORE if kind in LETTERS else CUT_BEFORE | CUT_HERE
    goes_on = {IN_WORD: LETTERS, IN_NUMBER: (NUMBER,), IN_SIGNS: (QUOTE, OTHER)}.get(state, ())
    return (state, 0) if kind in goes_on else (fresh, CUT_HERE)


_STEPS = np.array([[_split_step(state, kind) for kind in range(12)] for state in range(13)], np.uint8)
_NEXT, _CUTS = _STEPS[..., 0].ravel(), _STEPS[..., 1].ravel()


def find_cuts(kinds: np.ndarray) -> np.ndarray:
    """Positions at which a piece starts after another one, for a row of character kinds."""
    n = len(kinds)
    columns = np.full(-(-n // CHUNK) * CHUNK, END, np.uint8)
    columns[:n] = kinds
    columns = np.ascontiguousarray(columns.reshape(-1, CHUNK).T)
    # State map of every chunk: where it leads from each of the 13 states.
    maps = np.repeat(np.arange(13, dtype=np.uint8)[:, None], columns.shape[1], 1)
    for kind in columns:
        maps = _NEXT[maps * np.uint8(12) + kind]
    step = 1
    while step < maps.shape[1]:
        maps[:, step:] = np.take_along_axis(maps[:, step:], maps[:, :-step].astype(np.intp), 0)
        step *= 2
    state = np.append(np.uint8(AT_START), maps[AT_START, :-1])
    cuts = np.empty_like(columns)
    for k, kind in enumerate(columns):
        at = state * np.uint8(12) + kind
        cuts[k] = _CUTS[at]
        state = _NEXT[at]
    cuts = cuts.T.ravel()[:n]
    starts = (cuts & CUT_HERE).astype(bool)
    starts[:-1] |= (cuts[1:] & CUT_BEFORE).astype(bool)
    return np.flatnonzero(starts)


class CharacterKinds:
    """Kinds of code points, as the tokenizer library's own splitter tells them apart.

    Its Unicode version decides what a letter or a number is, so each code point is put to it
    once, when it first occurs.
    """

    def __init__(self) -> None:
        self.table = np.full(0x110000, 255, np.uint8)
        for letters, kind in (("stmd", STMD), ("r", R), ("v", V), ("l", L), ("e", E), (" ", SPACE), ("'", QUOTE)):
            self.table[[ord(c) for c in letters]] = kind
        self.splitter = ByteLevel(add_prefix_space=False, use_regex=True)

    def of(self, points: np.ndarray) -> np.ndarray:
        kinds = self.table[points]
        if (kinds == 255).any():
            for point in np.unique(points[kinds == 255]).tolist():
                self.table[point] = self._ask(chr(point))
            kinds = self.table[points]
        return kinds

    def _ask(self, char: str) -> int:
        for neighbour, kind in (("a", LETTER), ("1", NUMBER), ("!", OTHER)):
            if len(self.splitter.pre_tokenize_str(neighbour + char)) == 1:
                return kind
        return WHITE


def _byte_signs() -> dict[str, int]:
    """The sign that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves; the other bytes, in order, are written
    with the characters from 256 on.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class _State(dict):
    """A state of the merger: ``state[byte]`` gives the next state and the tokens added.

    ``read`` is the longest end of the piece that a longer token could begin with. ``ends``
    holds, for each point at which such a token could begin, the last token before it and how
    many tokens there are up to it compared with now, packed in one number. Nothing else
    about the piece can matter to what follows.
    """

    __slots__ = ("merger", "read", "ends")

    def __missing__(self, byte: int) -> tuple["_State", int]:
        found = self[byte] = self.merger.compile_step(self, byte)
        return found


# An entry of ``_State.ends`` is a token's id times _COUNTS plus _ZERO and the compared count.
_COUNTS, _ZERO = 1 << 12, 1 << 11
# Stands for the beginning of the piece, where no token comes before.
_NO_TOKEN = 1 << 30


class Merger:
    """Counts the tokens of pieces of text under the vocabulary's merge rules."""

    def __init__(self, vocabulary: dict[str, int], merges: list) -> None:
        sign = _byte_signs()
        text = {token: bytes(sign[c] for c in token) for token in vocabulary if all(c in sign for c in token)}
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in merges]
        self.tokens = {text[token]: i for token, i in vocabulary.items() if token in text}
        if max(map(len, self.tokens)) >= _ZERO:
            raise ValueError(f"tokens of {_ZERO} bytes or more are not supported")
        self.rank = {(vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(pairs)}
        # The two parts of a merged token and the rank of the rule that joins them.
        self.parts = {vocabulary[a + b]: (vocabulary[a], vocabulary[b], rank) for rank, (a, b) in enumerate(pairs)}
        self.beginnings = {token[:k] for token in self.tokens for k in range(len(token))}
        self.plans: dict[bytes, tuple] = {}
        self.restart()

    def restart(self) -> None:
        self.states: dict[tuple, _State] = {}
        self.stays: dict[tuple[int, int], bool] = {}
        self.known: dict[bytes, int] = {}
        self.start = self._state(b"", (_NO_TOKEN * _COUNTS + _ZERO,))

    def _state(self, read: bytes, ends: tuple) -> _State:
        state = self.states.get((read, ends))
        if state is None:
            state = self.states[read, ends] = _State()
            state.merger, state.read, state.ends = self, read, ends
        return state

    def count(self, piece: bytes) -> int:
        total = self.known.get(piece)
        if total is None:
            if len(self.states) > MAX_STATES or len(self.known) > MAX_PIECES:
                self.restart()
            state, total = self.start, 0
            for byte in piece:
                state, added = state[byte]
                total += added
            if len(piece) <= 32:
                self.known[piece] = total
        return total

    def compile_step(self, state: _State, byte: int) -> tuple[_State, int]:
        """The last token after ``byte`` is the longest one that the tokens before it leave whole."""
        read = state.read + bytes((byte,))
        plan = self.plans.get(read)
        if plan is None:
            plan = self.plans[read] = self._plan(read)
        next_read, candidates, carried = plan
        ends = state.ends
        for token, point in candidates:
            before, count = divmod(ends[point], _COUNTS)
            if before == _NO_TOKEN or self._both_stay(before, token):
                break
        else:
            raise ValueError(f"no token for byte {byte}")
        added = count - _ZERO + 1
        return self._state(next_read, (token * _COUNTS + _ZERO, *[ends[point] - added for point in carried])), added

    def _points(self, read: bytes) -> list[int]:
        """How many bytes before the end of ``read`` a longer token could begin."""
        return [k for k in range(len(read) + 1) if read[len(read) - k:] in self.beginnings]

    def _plan(self, read: bytes) -> tuple[bytes, list[tuple[int, int]], list[int]]:
        """What each state with the same end does: its new end, possible last tokens, and kept points."""
        before = {k: i for i, k in enumerate(self._points(read[:-1]))}
        candidates = [(self.tokens[read[k:]], before[len(read) - k - 1]) for k in range(len(read)) if read[k:] in self.tokens]
        points = self._points(read)
        return read[len(read) - points[-1]:], candidates, [before[k - 1] for k in points[1:]]

    def _both_stay(self, left: int, right: int) -> bool:
        """Whether the merge rules leave ``left`` and ``right`` as they are, side by side.

        Goes back through the merges that made the two tokens, latest first, and looks for a
        rule that would have joined the parts at the border while both of them existed.
        """
        known = self.stays.get((left, right))
        if known is None:
            known = self.stays[left, right] = self._border_holds(left, right)
        return known

    def _border_holds(self, left: int, right: int) -> bool:
        never = len(self.rank)
        left_until = right_until = never
        while True:
            rank = self.rank.get((left, right), never)
            # Of two places for one rule the first wins: there the left part is taken earlier.
            if rank < left_until and rank <= right_until and rank != never:
                return False
            made_left, made_right = self.parts.get(left, (0, 0, -1)), self.parts.get(right, (0, 0, -1))
            if made_left[2] < 0 and made_right[2] < 0:
                return True
            if made_right[2] >= made_left[2]:
                right, right_until = made_right[0], made_right[2]
            else:
                left, left_until = made_left[1], made_left[2]


class TokenCounter:
    """Token counts of whole texts; equal to the length of the tokenizer library's encoding."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        model, splitter = spec["model"], spec.get("pre_tokenizer") or {}
        plain = not (spec.get("normalizer") or model.get("ignore_merges") or model.get("dropout") or model.get("unk_token")
                     or model.get("continuing_subword_prefix") or model.get("end_of_word_suffix"))
        if (model.get("type") != "BPE" or splitter.get("type") != "ByteLevel" or not splitter.get("use_regex", True)
                or splitter.get("add_prefix_space") or not plain):
            raise ValueError("only byte-level BPE tokenizers with the standard pattern can be compiled")
        added = spec.get("added_tokens") or []
        if any(t.get(flag) for t in added for flag in ("lstrip", "rstrip", "single_word")):
            raise ValueError("added tokens that take in their surroundings are not supported")
        names = sorted((t["content"] for t in added), key=len, reverse=True)
        self.added = re.compile("|".join(map(re.escape, names))) if names else None
        self.merger = Merger(model["vocab"], model["merges"])
        self.kinds = CharacterKinds()

    def count(self, texts: list[str]) -> np.ndarray:
        """Number of tokens of every text; an added token's own text inside it is one token."""
        parts, owner, total = [], [], np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            between = self.added.split(text) if self.added and self.added.search(text) else [text]
            total[i] = len(between) - 1
            for part in between:
                if len(part) > PART_CHARS:
                    total[i] += self._count_long(part)
                elif part:
                    parts.append(part)
                    owner.append(i)
        if parts:
            pieces, of_part = self._pieces(parts, True)
            np.add.at(total, np.array(owner)[of_part], self._count_pieces(pieces))
        return total

    def _count_long(self, text: str) -> int:
        """Count a long text part by part; each starts where the last certain piece did."""
        total, at, size = 0, 0, PART_CHARS
        while at < len(text):
            part = text[at:at + size]
            last = at + size >= len(text)
            pieces, _ = self._pieces([part], last)
            if not last and len(pieces) < 2:
                size *= 2
                continue
            if not last:
                at -= len(pieces[-1].as_py().decode())
                pieces = pieces[:-1]
            total += int(self._count_pieces(pieces).sum())
            at, size = at + len(part), PART_CHARS
        return total

    def _pieces(self, parts: list[str], ended: bool) -> tuple[pa.Array, np.ndarray]:
        """All pieces of ``parts`` in order, and the part each one belongs to."""
        points = np.frombuffer("".join(parts).encode("utf-32-le"), np.uint32)
        kinds = self.kinds.of(points)
        widths = 1 + (points > 0x7F).astype(np.int32) + (points > 0x7FF) + (points > 0xFFFF)
        ends = np.cumsum([len(part) for part in parts])
        if ended:
            kinds, widths = np.insert(kinds, ends, END), np.insert(widths, ends, 0)
        offsets = np.append(0, np.cumsum(widths)).astype(np.int32)
        cuts = np.concatenate(([0], offsets[find_cuts(kinds)], offsets[-1:]))
        cuts = cuts[np.append(True, cuts[1:] != cuts[:-1])]
        data = "".join(parts).encode()
        pieces = pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(data)])
        part_starts = np.append(0, np.cumsum([len(part.encode()) for part in parts])[:-1])
        return pieces, np.searchsorted(part_starts, cuts[:-1], "right") - 1

    def _count_pieces(self, pieces: pa.Array) -> np.ndarray:
        distinct = pieces.dictionary_encode()
        counts = np.fromiter(map(self.merger.count, distinct.dictionary.to_pylist()), np.int64, len(distinct.dictionary))
        return counts[distinct.indices.to_numpy()]


def with_token_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``n_tokens``, the number of tokens of each whole ``text``, without begin or end tokens.

    ``tokenizer`` is the path of a byte-level BPE definition (``tokenizer.json``), read on the
    Spark driver. Every row stays, repeated ones too; a null or empty text has 0 tokens, and
    bytes that are not UTF-8 count as replacement characters. A column already named
    ``n_tokens`` is replaced. Nothing is shuffled, and texts of any length are read in parts.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(definition.value)
        for batch in blocks(batches, limit=BLOCK_BYTES):
            texts = [(raw or b"").decode("utf-8", "replace") for raw in batch["text"].cast(pa.binary()).to_pylist()]
            yield batch.append_column("n_tokens", pa.array(counter.count(texts), pa.int64()))

    docs = docs.drop("n_tokens")
    return docs.mapInArrow(count, StructType([*docs.schema.fields, StructField("n_tokens", LongType())]))


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer: str | None = None,
                          max_tokens: int = 512) -> DataFrame:
    """Per document its bytes and tokens, and whether it exceeds a context of ``max_tokens``.

    ``tokenizer`` defaults to ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    sized = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return with_token_counts(sized, tokenizer).select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > max_tokens).alias("over_limit"))
