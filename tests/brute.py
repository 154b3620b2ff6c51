"""Plain-Python reference implementations used as test oracles."""

from __future__ import annotations

import hashlib
import itertools
import re


def split_line(line: str, sep: str = ";", quote: str = '"') -> list:
    """Split a delimited line by scanning characters; None for unquoted empty fields."""
    out, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == quote:
            j, buf = i + 1, []
            closed = False
            while j < n:
                if line[j] == quote:
                    if j + 1 < n and line[j + 1] == quote:
                        buf.append(quote)
                        j += 2
                        continue
                    closed = True
                    break
                buf.append(line[j])
                j += 1
            if closed and (j + 1 == n or line[j + 1] == sep):
                out.append("".join(buf))
                i = j + 1
            else:
                k = line.find(sep, i)
                k = n if k < 0 else k
                out.append(line[i:k])
                i = k
        else:
            k = line.find(sep, i)
            k = n if k < 0 else k
            v = line[i:k]
            out.append(v if v != "" else None)
            i = k
        if i >= n:
            break
        i += 1
        if i == n:
            out.append(None)
            break
    return out


def folder_tables(rows, suffix: str = ".csv"):
    """``{file_name: (columns, {line_no: fields})}`` from ``(file_name, line_no, line)`` rows."""
    lines = {}
    for f, ln, line in rows:
        if f.endswith(suffix):
            lines.setdefault(f, {})[ln] = line
    tables = {}
    for f, by_no in lines.items():
        if 0 not in by_no:
            continue
        cols = split_line(by_no[0])
        data = {ln: split_line(v) for ln, v in by_no.items() if ln > 0}
        tables[f] = (cols, data, {ln: v for ln, v in by_no.items() if ln > 0})
    return tables


def attribute_values(tables, qualify: bool = True, suffix: str = ".csv") -> dict:
    values = {}
    for f, (cols, data, _) in tables.items():
        table = f[: -len(suffix)]
        for fields in data.values():
            for i, c in enumerate(cols):
                v = fields[i] if i < len(fields) else None
                if v is not None:
                    attr = f"{table}.{c}" if qualify else c
                    values.setdefault(attr, set()).add(v)
    return values


def ind_pairs(values: dict) -> set:
    return {(a, b) for a in values for b in values if a != b and values[a] <= values[b]}


def sha(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def puzzle_answers(rows):
    """``{puzzle_id: plaintext or None}`` over raw puzzle tuples, by exhaustive search.

    Each tuple is ``(puzzle_id, chars, length_text, digest, hints)``.
    """
    lookups = {}
    answers = {}
    for pid, chars, length_text, digest, hints in rows:
        t = None if length_text is None else re.sub(r"^\s+|\s+$", "", length_text)
        if t is None or not re.fullmatch(r"[0-9]+", t) or int(t) <= 0 or digest is None:
            continue
        if chars not in lookups:
            lookups[chars] = {sha("".join(p[:-1])): p[-1] for p in itertools.permutations(chars)}
        table = lookups[chars]
        excluded = {table[h] for h in (hints or []) if h is not None and h in table}
        residual = [c for c in chars if c not in excluded]
        found = None
        for w in itertools.product(residual, repeat=int(t)):
            w = "".join(w)
            if sha(w) == digest and (found is None or w < found):
                found = w
        prev = answers.get(pid)
        answers[pid] = found if prev is None else (prev if found is None else min(prev, found))
    return answers


def words_of(positions) -> dict:
    """Word form of a set of non-negative positions: ``{word_idx: signed word}``."""
    words = {}
    for p in positions:
        words[p // 64] = words.get(p // 64, 0) | (1 << (p % 64))
    return {w: (v - (1 << 64) if v >= (1 << 63) else v) for w, v in words.items()}
