"""Finds passages that repeat themselves in step, and collapses them to one turn.

A run is a stretch of words with period q: each word equals the one q places before it, for at
least ``MIN_REPEATS`` turns.  Every word of a run therefore occurs that often within it.
Each text is split at the words that are too rare for any run, then the parts are split by the
same rule again until nothing changes.  Ordinary prose falls apart at once; the surviving
segments are compared with themselves, shifted by the lags at which they may repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytriage.llm.text_arrays import TextBlock, text_blocks
from skytriage.llm.text_tasks import with_results

MIN_REPEATS = 4
MIN_LENGTH = 6
#: Texts made to lose one word at a time stop splitting here; the scan is exact on unsplit segments too.
MAX_ROUNDS = 100


def _segments(at: np.ndarray, part: np.ndarray) -> np.ndarray:
    """Numbers, from 0, of the stretches of neighbouring words that share their part."""
    new = (np.diff(at, prepend=at[:1]) > 1) | (np.diff(part, prepend=part[:1]) != 0)
    return np.cumsum(new)


def split_by_rarity(words: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the words that may lie in a run, and the segment of each.

    ``words`` are numbers from 0; ``doc`` is each word's document, ascending.
    """
    kinds = int(words.max(initial=0)) + 1
    at, part, stable = np.arange(len(words)), doc, [np.zeros(0, np.int64)]
    for _ in range(MAX_ROUNDS):
        if not len(at):
            break
        _, kind, count = np.unique(part * kinds + words[at], return_inverse=True, return_counts=True)
        rare = count[kind] < MIN_REPEATS
        splits = np.zeros(int(part[-1]) + 1, bool)
        splits[part[rare]] = True
        stable.append(at[~splits[part]])
        left = splits[part] & ~rare
        at, part = at[left], _segments(at[left], part[left])
        long = np.bincount(part)[part] >= MIN_LENGTH
        at, part = at[long], part[long]
    at = np.sort(np.concatenate([*stable, at]))
    return at, _segments(at, doc[at])


def possible_lags(words: np.ndarray, segment: np.ndarray) -> list[tuple[int, int]]:
    """(segment, lag) for every period a run of the segment can have, in ascending order.

    For lags from s to 2s - 1, a run holds one of the places that are multiples of s together with
    the 2s words from there, and these words come again exactly one period later.  So the next
    place with the same 2s words tells the period.
    """
    found: set[tuple[int, int]] = set()
    at, name, size = np.arange(len(words)), words, 1  # ``name`` numbers the different runs of ``size`` words
    first = np.searchsorted(segment, np.arange(segment[-1] + 1 if len(segment) else 0))
    length = np.diff(first, append=len(segment))
    scale = 1
    while len(at):
        # join each place's words with those of the place ``size`` further on
        after = np.full(len(words), -1)
        after[at] = name
        ok = at + 2 * size <= (first + length)[segment[at]]
        at, name = at[ok], name[ok]
        _, name = np.unique(name * (int(after.max(initial=0)) + 1) + after[at + size], return_inverse=True)
        size *= 2
        order = np.argsort(name, kind="stable")
        here, there = at[order[:-1]], at[order[1:]]
        lag = there - here
        fits = (np.diff(name[order]) == 0) & (segment[here] == segment[there]) & (lag >= scale) & (lag < 2 * scale)
        fits &= (here - first[segment[here]]) % scale == 0
        found.update(zip(segment[here[fits]].tolist(), lag[fits].tolist(), strict=True))
        scale *= 2
        enough = length[segment[at]] >= MIN_REPEATS * scale
        at, name = at[enough], name[enough]
    return sorted(found)


def find_runs(words: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Rows of (first word, length, period), by first word, then period; first words count over all documents."""
    at, segment = split_by_rarity(words, doc)
    kept = words[at]
    first = np.searchsorted(segment, np.arange(segment[-1] + 2 if len(segment) else 1))
    runs: list[np.ndarray] = []
    own, shorter = -1, {}  # the runs of the present segment by period
    for s, q in possible_lags(kept, segment):
        if s != own:
            own, shorter = s, {}
        part = kept[first[s]:first[s + 1]]
        same = np.concatenate([[False], part[:-q] == part[q:], [False]])
        start, end = np.flatnonzero(same[1:] != same[:-1]).reshape(-1, 2).T
        long = end - start + q >= max(MIN_LENGTH, MIN_REPEATS * q)
        start, end = start[long], end[long] + q
        for p, (a, b) in shorter.items():  # a stretch that repeats at a part of the lag already is no run of this lag
            if q % p == 0 and len(start):
                k = np.searchsorted(a, start, side="right") - 1
                new = (k < 0) | (b[k] < end)
                start, end = start[new], end[new]
        if len(start):
            shorter[q] = (start, end)
            runs.append(np.stack([at[first[s]] + start, end - start, np.full(len(start), q)], 1))
    out = np.concatenate(runs) if runs else np.zeros((0, 3), np.int64)
    return out[np.lexsort((out[:, 2], out[:, 0]))]


def _joined(block: TextBlock, first: np.ndarray, last: np.ndarray, doc: np.ndarray) -> pa.Array:
    """Each document's given words with one space between them."""
    change = np.zeros(len(block.data) + 1, np.int8)
    change[first] += 1
    change[last] -= 1
    chosen = np.cumsum(change[:-1], dtype=np.int8).astype(bool)
    between = last[:-1][doc[:-1] == doc[1:]]  # the white space after every word but a document's last
    chosen[between] = True
    data = block.data.copy()
    data[between] = 0x20
    ends = np.concatenate([[0], np.cumsum(chosen, dtype=np.int64)])[block.starts]
    return pa.Array.from_buffers(pa.large_string(), block.n_docs,
                                 [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data[chosen])]).cast(pa.string())


def _runs_and_rest(block: TextBlock) -> list[pa.Array]:
    first, last, doc = block.words()
    _, words = np.unique(block.span_hashes(first, last), return_inverse=True)
    runs = find_runs(words, doc)
    starts = np.searchsorted(doc, np.arange(block.n_docs))
    of = doc[runs[:, 0]] if len(runs) else np.zeros(0, np.int64)
    fields = [runs[:, 0] - starts[of], runs[:, 1], runs[:, 2]]
    rows = pa.StructArray.from_arrays([pa.array(f) for f in fields], ["start", "length", "period"])
    lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(of, np.arange(block.n_docs + 1)), pa.int32()), rows)
    repeated = np.zeros(len(words) + 1, np.int64)
    np.add.at(repeated, runs[:, 0] + runs[:, 2], 1)
    np.add.at(repeated, runs[:, 0] + runs[:, 1], -1)
    keep = np.cumsum(repeated[:-1]) == 0
    return [pa.array(np.bincount(doc, minlength=block.n_docs)), lists, _joined(block, first[keep], last[keep], doc[keep])]


def collapse_runs(docs: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """``row`` (the ``keep`` columns), ``n_words``, ``runs`` and ``collapsed`` for every whole text.

    Words lie between ASCII white space and are numbered from 0.  ``runs`` are all stretches of at
    least ``MIN_LENGTH`` words and ``MIN_REPEATS`` periods, as long as they go, with their smallest
    period, by start and period.  ``collapsed`` is the text without the words that any run holds
    after its first period, one space between the others.  Null, empty and blank texts have no runs
    and an empty ``collapsed``.  Repeated rows are treated each by itself, and an empty table gives
    an empty result.
    """
    def task():
        def run(columns: list[pa.Array]) -> Iterator[list[pa.Array]]:
            for _, block in text_blocks(columns[0]):
                yield _runs_and_rest(block)
        return run

    return with_results(docs, [F.col(text_col).cast("string")], keep, task,
                        "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
