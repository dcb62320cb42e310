"""Runs of words that repeat with a fixed period, such as a sentence said over and over.

The suffixes of every text are sorted, and with the lengths of the prefixes that
neighbours share they form intervals of suffixes with a common prefix.  Two
suffixes of an interval that lie as far apart as that prefix is long start a
square, a passage said twice in a row.  It is enough to look from the suffixes
of the smaller children of each interval, which bounds the work by n log n.  Each
square found that way ends where its repetition ends; moved back word by word as
long as it stays a square, it gives the run.

All steps work on arrays over many texts at once.  Texts never meet: the work
grows with their number and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.words import words_of

MIN_WORDS = 6
MIN_EXPONENT = 4

# Words whose suffixes are sorted at once; a longer text is sorted by itself.
BATCH_WORDS = 300_000

RUNS = ("doc_id bigint, n_words bigint, "
        "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed_text string")
_RUNS = pa.schema([
    ("doc_id", pa.int64()), ("n_words", pa.int64()),
    ("runs", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()),
                                 ("period", pa.int64())]))),
    ("collapsed_text", pa.string())])


class _Numbers(dict):
    """Numbers words in order of appearance."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _heads(changed: np.ndarray) -> np.ndarray:
    """For every place the last one at which ``changed`` is true."""
    return np.maximum.accumulate(np.where(changed, np.arange(len(changed)), 0))


def suffix_ranks(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The suffix array, and ranks by the first 1, 2, 4, ... words.

    ``ends`` holds for every word the end of its text.  Suffixes of one text are
    neighbours in the order, and suffixes have the same rank if they belong to
    one text and share that many words.  The last ranks are all different.
    """
    total = len(words)
    keys = ends.astype(np.int64) << 32 | words
    order = np.argsort(keys, kind="stable").astype(np.int32)
    keys = keys[order]
    rank = np.empty(total, np.int32)
    rank[order] = _heads(np.r_[True, keys[1:] != keys[:-1]])
    levels, width = [rank], 1
    while True:
        heads = rank[order]
        open_places = np.flatnonzero(np.r_[heads[1:] == heads[:-1], False]
                                     | np.r_[False, heads[1:] == heads[:-1]])
        if not len(open_places):
            return order, levels
        own, heads = order[open_places], heads[open_places]
        after = own + width
        inside = after < ends[own]
        after = np.where(inside, rank[np.minimum(after, total - 1)] + np.int64(1), 0)
        keys = heads.astype(np.int64) << 32 | after
        sort = np.argsort(keys, kind="stable")
        order[open_places], keys = own[sort], keys[sort]
        rank = rank.copy()
        rank[own[sort]] = open_places[_heads(np.r_[True, keys[1:] != keys[:-1]])]
        levels.append(rank)
        width *= 2


def shared_after(one: np.ndarray, two: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """How many words two suffixes share from their start."""
    shared, last = np.zeros(len(one), np.int32), len(levels[0]) - 1
    for k in reversed(range(len(levels))):
        a, b = one + shared, two + shared
        same = (np.maximum(a, b) <= last) & (
            levels[k][np.minimum(a, last)] == levels[k][np.minimum(b, last)])
        shared += same.astype(np.int32) << k
    return shared


def shared_before(one: np.ndarray, two: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """How many words are the same before two places, going back."""
    shared = np.zeros(len(one), np.int32)
    for k in reversed(range(len(levels))):
        a, b = one - shared - (1 << k), two - shared - (1 << k)
        same = (np.minimum(a, b) >= 0) & (
            levels[k][np.maximum(a, 0)] == levels[k][np.maximum(b, 0)])
        shared += same.astype(np.int32) << k
    return shared


def _interval_bounds(shared: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Around every place the stretch of the suffix array that shares as much as it does.

    ``shared[i]`` belongs to the suffixes ``i - 1`` and ``i``; the first entry
    and one after the last are 0.  Minima over stretches of 1, 2, 4, ... entries
    let every place grow both ways in a few steps.
    """
    depth, minima = shared[places], [shared]
    while True:
        width = 1 << len(minima) - 1
        wider = np.minimum(minima[-1][:-width], minima[-1][width:])
        if not wider.any():
            break
        minima.append(wider)
    low, high = places.copy(), places + 1  # entries low ... high - 1 are deep enough
    for k in reversed(range(len(minima))):
        width = 1 << k
        start = np.maximum(low - width, 0)
        low = np.where((low >= width) & (minima[k][start] >= depth), low - width, low)
        start = np.minimum(high, len(minima[k]) - 1)
        high = np.where((high < len(minima[k])) & (minima[k][start] >= depth), high + width, high)
    return low - 1, high  # suffixes low - 1 ... high - 1


def _smaller_children(shared: np.ndarray) -> tuple[np.ndarray, ...]:
    """Places of the suffix array outside the largest child of their interval.

    Returns the place, and depth and bounds of the interval; a place comes once
    for every interval in which its child is not the largest.
    """
    places = np.flatnonzero(shared).astype(np.int64)
    low, high = _interval_bounds(shared, places)
    order = np.lexsort((places, shared[places], low))
    places, low, high = places[order], low[order], high[order]
    depth = shared[places]
    first = np.r_[True, (low[1:] != low[:-1]) | (depth[1:] != depth[:-1])]
    last = np.r_[first[1:], True]
    # Every boundary starts a child; the first child starts with the interval.
    starts = np.r_[low[first], places]
    stops = np.r_[places[first], np.where(last, high, np.r_[places[1:], 0])]
    number = np.cumsum(first) - 1
    owner = np.r_[np.arange(number[-1] + 1), number]
    size = stops - starts
    order = np.lexsort((size, owner))
    small = order[np.r_[owner[order][1:] == owner[order][:-1], False]]  # all but the largest
    size, owner = size[small], owner[small]
    ahead = np.cumsum(size) - size
    members = np.repeat(starts[small] - ahead, size) + np.arange(size.sum())
    interval = np.repeat(np.flatnonzero(first)[owner], size)
    return members, depth[interval], low[interval], high[interval]


def find_runs(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of every run of at least two periods.

    ``words`` are the numbered words of one or more texts, ``ends`` the end of
    the text for each of them.
    """
    none = np.empty(0, np.int64)
    if len(words) < 2:
        return none, none, none
    order, levels = suffix_ranks(words, ends)
    place = levels[-1]
    shared = np.zeros(len(words) + 1, np.int32)
    near = 1 + np.flatnonzero(levels[0][order[1:]] == levels[0][order[:-1]])
    if not len(near):
        return none, none, none
    shared[near] = shared_after(order[near - 1], order[near], levels)
    member, depth, low, high = _smaller_children(shared)
    at = order[member].astype(np.int64)
    found = []
    for first, other in ((at, at + depth), (at - depth, at - depth)):
        inside = (other >= 0) & (other < len(words))
        ranked = place[np.where(inside, other, 0)]
        square = inside & (ranked >= low) & (ranked < high)
        found.append(np.stack([first[square], depth[square].astype(np.int64)]))
    start, period = np.unique(np.concatenate(found, axis=1), axis=1)
    # Only squares that no following word continues; each run has one of them.
    end, text_end = start + 2 * period, ends[start]
    follows = np.minimum(end, len(words) - 1)
    last = (end >= text_end) | (words[follows] != words[follows - period])
    start, period, end = start[last], period[last], end[last]
    start = start - shared_before(start, start + period, levels)
    # The same stretch also has the multiples of its smallest period.
    order = np.lexsort((period, end, start))
    start, period, end = start[order], period[order], end[order]
    smallest = np.r_[True, (start[1:] != start[:-1]) | (end[1:] != end[:-1])][:len(start)]
    return start[smallest], end[smallest], period[smallest]


def _described(texts: list[tuple[int | None, list[bytes]]], min_words: int,
               min_exponent: int) -> pa.RecordBatch:
    """Runs and collapsed text of a batch of texts."""
    lengths = np.array([len(words) for _, words in texts])
    offsets = np.cumsum(lengths) - lengths
    numbers = _Numbers()
    words = np.fromiter(map(numbers.__getitem__, chain.from_iterable(text for _, text in texts)),
                        np.int64, int(lengths.sum()))
    start, end, period = find_runs(words, np.repeat(offsets + lengths, lengths))
    long = end - start >= np.maximum(min_words, min_exponent * period)
    start, end, period = start[long], end[long], period[long]
    order = np.lexsort((period, start))
    start, end, period = start[order], end[order], period[order]
    # +1 and -1 where a repetition starts and ends: words under a positive sum go.
    covered = np.zeros(len(words) + 1, np.int64)
    np.add.at(covered, start + period, 1)
    np.add.at(covered, end, -1)
    keep = np.cumsum(covered)[:-1] == 0
    cuts = np.searchsorted(start, np.r_[offsets, len(words)])
    runs, collapsed = [], []
    for i, (_, text) in enumerate(texts):
        own, at = slice(cuts[i], cuts[i + 1]), offsets[i]
        runs.append([{"start": s, "length": e - s - at, "period": p} for s, e, p in zip(
            (start[own] - at).tolist(), end[own].tolist(), period[own].tolist())])
        if runs[-1]:
            text = [text[k] for k in np.flatnonzero(keep[at:at + len(text)])]
        collapsed.append(b" ".join(text).decode("utf-8"))
    return pa.RecordBatch.from_arrays(
        [pa.array([doc for doc, _ in texts], pa.int64()), pa.array(lengths, pa.int64()),
         pa.array(runs, _RUNS.field("runs").type), pa.array(collapsed, pa.string())],
        schema=_RUNS)


def periodic_runs(documents: DataFrame, min_words: int = MIN_WORDS,
                  min_exponent: int = MIN_EXPONENT) -> DataFrame:
    """``doc_id, n_words, runs, collapsed_text`` for every document.

    A run is a stretch of consecutive words in which words ``period`` apart are
    the same, for the smallest such period, and that no word on either side
    continues.  ``runs`` lists those of at least ``min_words`` words and
    ``min_exponent`` periods (2 or more) by start and period, with the number of
    the first word from 0.  ``collapsed_text`` keeps the first period of every
    run: a word goes if any run holds it after its first period; the rest is
    joined by single spaces.

    Null and blank texts have no words, no runs and an empty collapsed text.
    Every input row gives one row, repeated rows and rows without ``doc_id``
    included.  Other columns are ignored.
    """
    if min_exponent < 2:
        raise ValueError("a run has two periods at least")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, count = [], 0
        for batch in batches:
            for doc, text in zip(batch.column("doc_id"), batch.column("text")):
                words = words_of(text.as_py())
                if waiting and count + len(words) > BATCH_WORDS:
                    yield _described(waiting, min_words, min_exponent)
                    waiting, count = [], 0
                waiting.append((doc.as_py(), words))
                count += len(words)
        if waiting:
            yield _described(waiting, min_words, min_exponent)

    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                            F.col("text").cast("string").alias("text")).mapInArrow(scan, RUNS)
