"""Removal of passages that occur earlier in the collection.

Every window of a fixed number of words gets a Rabin-Karp hash.  Windows are
dealt by hash over the shuffle partitions, where equal ones meet and all but
the first are marked; marked windows of a document merge into the intervals
that are cut from it.  Hashes travel as packed arrays, a few bytes per window,
and each batch of documents sends a window it holds several times only once,
so a passage that a third of all documents share is a few rows, not a third
of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.words import mix64, window_hashes, word_hashes, words_of

WINDOW_WORDS = 20
# A second window hash picks the partition, which adds its bits to the 64 of
# the first: accidental agreement stays as rare when data and partitions grow.
DEAL_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)

# Documents whose windows are hashed and packed at once in a task.
BATCH_DOCUMENTS = 4000

PACKED = "part int, hashes binary, ids binary, counts binary, places binary"
MARKED = "doc_id bigint, marked binary"
_PACKED = pa.schema([("part", pa.int32()), ("hashes", pa.binary()), ("ids", pa.binary()),
                     ("counts", pa.binary()), ("places", pa.binary())])
_MARKED = pa.schema([("doc_id", pa.int64()), ("marked", pa.binary())])


def _pack_places(places: np.ndarray) -> bytes:
    """Differences of the places as byte planes, which compress to about a byte each."""
    steps = np.diff(places, prepend=np.int32(0)).astype(np.int32)
    return steps.view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpack_places(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(4, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.int32).ravel(), dtype=np.int32)


def _runs(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of each run of equal ids, and the run lengths."""
    starts = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]]) if len(ids) else np.empty(0, int)
    return starts, np.diff(np.r_[starts, len(ids)])


def _packed_rows(part: np.ndarray, hashes: np.ndarray | None, ids: np.ndarray,
                 places: np.ndarray) -> Iterator[tuple]:
    """One row per partition, in order of document and place."""
    order = np.argsort(part, kind="stable")
    bounds = np.flatnonzero(np.r_[True, np.diff(part[order]) != 0, True]) if len(part) else []
    for start, end in zip(bounds[:-1], bounds[1:]):
        own = order[start:end]
        starts, counts = _runs(ids[own])
        yield (int(part[own[0]]), None if hashes is None else hashes[own].tobytes(),
               ids[own][starts].tobytes(), counts.astype(np.uint32).tobytes(),
               _pack_places(places[own]))


def _windows(size: int, parts: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (batch.slice(start, BATCH_DOCUMENTS) for batch in batches
                      for start in range(0, batch.num_rows, BATCH_DOCUMENTS)):
            ids, texts = batch.column("doc_id").to_numpy(), batch.column("text")
            hashes, deal, owner, places = [], [], [], []
            for i in np.argsort(ids, kind="stable"):
                words = word_hashes(words_of(texts[int(i)].as_py()))
                own = window_hashes(words, size)
                hashes.append(own)
                deal.append((mix64(window_hashes(words, size, DEAL_MULTIPLIER))
                             % np.uint64(parts)).astype(np.uint32))
                owner.append(np.full(len(own), ids[i]))
                places.append(np.arange(len(own), dtype=np.int32))
            if not hashes:
                continue
            hashes, deal = np.concatenate(hashes), np.concatenate(deal)
            owner, places = np.concatenate(owner), np.concatenate(places)
            _, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
            lead = first[inverse]
            later = (owner != owner[lead]) | (places != places[lead])
            first.sort()
            rows = list(_packed_rows(deal[first], hashes[first], owner[first], places[first]))
            # Windows seen earlier in this batch are settled; they only pass by.
            rows += _packed_rows(_deal_documents(owner[later], parts), None, owner[later],
                                 places[later])
            yield from _batches(rows, _PACKED)
    return scan


def _batches(rows: list[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for start in range(0, len(rows), 10_000):
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, field.type)
             for column, field in zip(zip(*rows[start:start + 10_000]), schema)], schema=schema)


def _unpacked(row: dict) -> tuple[np.ndarray, np.ndarray]:
    return (np.repeat(np.frombuffer(row["ids"], np.int64), np.frombuffer(row["counts"], np.uint32)),
            _unpack_places(row["places"]))


def _deal_documents(ids: np.ndarray, parts: int) -> np.ndarray:
    return (mix64(ids.view(np.uint64)) % np.uint64(parts)).astype(np.uint32)


def _later_windows(parts: int):
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Marks the windows of one partition that have an earlier equal."""
        hashes, owner, places = [], [], []
        for batch in batches:
            rows = batch.to_pylist()
            yield from _batches([tuple(row.values()) for row in rows if row["hashes"] is None],
                                _PACKED)
            for row in rows:
                if row["hashes"] is not None:
                    ids, own = _unpacked(row)
                    hashes.append(np.frombuffer(row["hashes"], np.uint64))
                    owner.append(ids)
                    places.append(own)
        if not hashes:
            return
        hashes = np.concatenate(hashes)
        owner, places = np.concatenate(owner), np.concatenate(places)
        order = np.argsort(hashes, kind="stable")
        ordered = hashes[order]
        equal = ordered[1:] == ordered[:-1]
        order = order[np.r_[equal, False] | np.r_[False, equal]]
        order = order[np.lexsort((places[order], owner[order], hashes[order]))]
        starts, counts = _runs(hashes[order])
        lead = np.repeat(order[starts], counts)
        later = order[(owner[order] != owner[lead]) | (places[order] != places[lead])]
        later = later[np.lexsort((places[later], owner[later]))]
        yield from _batches(list(_packed_rows(_deal_documents(owner[later], parts), None,
                                              owner[later], places[later])), _PACKED)
    return mark


def _by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All marks of each document of one partition in one row."""
    marks = [_unpacked(row) for batch in batches for row in batch.to_pylist()]
    if not marks:
        return
    ids, places = (np.concatenate(column) for column in zip(*marks))
    order = np.lexsort((places, ids))
    ids, places = ids[order], places[order]
    yield from _batches([(int(ids[start]), places[start:start + count].tobytes())
                         for start, count in zip(*_runs(ids))], _MARKED)


def _cut(size: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, spans, kept = [], [], [], []
            for text, marked in zip(batch.column("text"), batch.column("marked")):
                words, found = words_of(text.as_py()), marked.as_py()
                intervals = []
                if found:
                    places = np.unique(np.frombuffer(found, np.int32))
                    places = places[places <= len(words) - size]
                    breaks = np.flatnonzero(np.diff(places) > size)
                    intervals = [(int(a), int(b) + size) for a, b in
                                 zip(places[np.r_[0, breaks + 1]], places[np.r_[breaks, -1]])
                                 ] if len(places) else []
                left, at = [], 0
                for start, end in intervals:
                    left += words[at:start]
                    at = end
                left += words[at:] if at else words
                n_words.append(len(words))
                n_removed.append(len(words) - len(left))
                spans.append([{"start": a, "end": b} for a, b in intervals])
                kept.append(b" ".join(left).decode("utf-8", "surrogatepass"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words, pa.int64()),
                 pa.array(n_removed, pa.int64()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                 pa.array(kept, pa.string())],
                ("doc_id", "n_words", "n_removed", "removed", "kept_text"))
    return cut


def remove_repeated_passages(documents: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id, n_words, n_removed, removed, kept_text`` for every document.

    A word is removed when a window of ``size`` words that covers it also
    starts earlier: in a document with a smaller ``doc_id``, or earlier in the
    same one.  ``removed`` lists the maximal intervals cut, as word numbers
    from ``start`` up to ``end``; ``kept_text`` is the rest, joined by single
    spaces.

    Null texts and texts shorter than a window keep all their words.  Rows
    without a ``doc_id`` have no place in the order: they keep their words and
    mark no others.  Rows that repeat a ``doc_id`` count as one document, and
    the places cut from one are cut from all of them.  Other columns are
    ignored.
    """
    spark = documents.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    documents = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                                 F.col("text").cast("string").alias("text"))
    marked = (documents.where("doc_id IS NOT NULL").mapInArrow(_windows(size, parts), PACKED)
              .repartitionById(parts, F.col("part")).mapInArrow(_later_windows(parts), PACKED)
              .repartitionById(parts, F.col("part")).mapInArrow(_by_document, MARKED))
    return documents.join(marked, "doc_id", "left").mapInArrow(
        _cut(size), "doc_id bigint, n_words bigint, n_removed bigint, "
        "removed array<struct<start: bigint, end: bigint>>, kept_text string")
