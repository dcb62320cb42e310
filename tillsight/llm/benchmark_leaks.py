"""Documents that hold passages of a benchmark, in its words or nearly so.

Benchmark items are cut into passages and weighted by TF-IDF, with document
frequencies counted over the whole collection.  A distributed randomised SVD
of these passages gives a latent space; every stretch of every document is
projected into it and compared by cosine.  What comes close is checked word
by word, by the longest common subsequence with the passage and with the whole
item; for looser paraphrases of an item, its closing sentence, the answer, has
to be there too.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PASSAGE_WORDS, STEP = 32, 16
RANK, OVERSAMPLING, POWER_ROUNDS = 64, 8, 2
# A stretch is a candidate for a passage when their angle is small enough and it
# reaches far enough in the passage's direction.  A stretch may miss a quarter of
# the passage and a paraphrase four words in ten: 0.45 of its length is left, and
# chance and the lower rank take from that.
MIN_COSINE, MIN_LENGTH = 0.3, 0.35
# Shares of words found in order: enough alone, for a passage or a whole item, or
# for an item with its answer.
SURE_SHARE, LOOSE_SHARE, ANSWER_SHARE = 0.8, 0.6, 0.8
# Items searched for at once.  Their terms and vectors are all that is sent to
# the executors (about 300 bytes a term); more items take further passes.
BLOCK_ITEMS = 20_000

_PUNCTUATION = string.punctuation.encode()
LEAKS = "doc_id bigint, item_id bigint, cosine double, shared double, start bigint"


def plain_words(text: str | None) -> list[bytes]:
    """Lower-cased words without ASCII punctuation."""
    return (text or "").lower().encode("utf-8", "surrogatepass").translate(
        None, _PUNCTUATION).split()


def common_subsequence(one: list[bytes], two: list[bytes]) -> int:
    """Length of the longest common subsequence, by bit-parallel dynamic programming."""
    places: dict[bytes, int] = {}
    for i, word in enumerate(one):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(one)) - 1
    row = full
    for word in two:
        match = row & places.get(word, 0)
        row = (row + match | row - match) & full
    return len(one) - row.bit_count()


def _document_frequencies(terms):
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary, n = terms.value, 0
        found = np.zeros(len(vocabulary), np.int64)
        known = vocabulary.keys()
        for batch in batches:
            n += len(batch)
            for text in batch["text"]:
                own = known & set(plain_words(text))
                found[[vocabulary[word] for word in own]] += 1
        own = np.flatnonzero(found)
        yield pd.DataFrame({"term": np.r_[-1, own], "n": np.r_[n, found[own]]})
    return count


def _product(terms, basis: np.ndarray):
    """Partial sums of ``A' (A basis)`` over the passages of a task."""
    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for ids, weights in zip(batch["terms"], batch["weights"]):
                image = weights @ basis[ids]
                for term, weight in zip(ids, weights):
                    total[term] = total.get(term, 0) + weight * image
        yield pd.DataFrame({"term": list(total), "row": list(total.values())})
    return multiply


def latent_terms(passages: DataFrame, n_terms: int, rank: int = RANK) -> np.ndarray:
    """Vectors of the terms: leading right singular vectors of the passage matrix.

    ``passages`` has the distinct ``terms`` and their ``weights`` per row.  The
    range of the matrix is found from a random start by power rounds; each
    multiplies by the matrix and its transpose on the executors, and only the
    small orthogonalisation runs on the driver.
    """
    width = min(n_terms, rank + OVERSAMPLING)
    basis = np.linalg.qr(np.random.default_rng(1).standard_normal((n_terms, width)))[0]
    values = None
    for _ in range(POWER_ROUNDS + 1):
        image = np.zeros_like(basis)
        summed = passages.mapInPandas(_product(n_terms, basis), "term int, row array<double>")
        for row in summed.toLocalIterator():
            image[row.term] += row.row
        # Rayleigh-Ritz: the best vectors within the current range.
        values, turn = np.linalg.eigh(basis.T @ image)
        basis = np.linalg.qr(image @ turn[:, ::-1])[0]
    return basis[:, :min(rank, int((values > 1e-9).sum()) or 1)].astype(np.float32)


def _search(shared):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary, vectors, queries, lengths, owners, places_in_item, items = shared.value
        for batch in batches:
            found = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words = plain_words(text)
                ids = np.fromiter(map(vocabulary.get, words, [-1] * len(words)), np.int64,
                                  len(words))
                places = np.flatnonzero(ids >= 0)
                if len(places) < 3:
                    continue
                block, starts = np.unique(places // STEP, return_index=True)
                steps = np.zeros((len(words) // STEP + 2, vectors.shape[1]), np.float32)
                steps[block] = np.add.reduceat(vectors[ids[places]], starts, axis=0)
                stretches = steps[:-1] + steps[1:]
                # What reaches so far along a passage is at least as long.
                length = np.linalg.norm(stretches, axis=1)
                for own in np.array_split(np.flatnonzero(length >= MIN_LENGTH * lengths.min()),
                                          len(stretches) // 4096 + 1):
                    along = stretches[own] @ queries.T
                    close = (along >= MIN_COSINE * length[own, None]) & (
                        along >= MIN_LENGTH * lengths)
                    found += [(doc_id, *leak) for stretch, query in zip(*np.nonzero(close))
                              if (leak := _confirm(words, int(own[stretch]) * STEP,
                                                   places_in_item[query], *items[owners[query]],
                                                   along[stretch, query] / length[own[stretch]]))]
            result = pd.DataFrame(found, columns=["doc_id", "item_id", "cosine", "shared",
                                                  "start"])
            yield result.sort_values("shared").drop_duplicates(["doc_id", "item_id"], keep="last")
    return search


def _least_found(item: list[bytes]) -> float:
    """How many distinct words of an item a text must have to hold it or a passage of it."""
    whole = len(set(item)) - (1 - LOOSE_SHARE) * len(item)
    return min([whole, *(len(set(item[i:i + PASSAGE_WORDS])) - (1 - SURE_SHARE) * PASSAGE_WORDS
                         for i in range(len(item) - PASSAGE_WORDS + 1))])


def _confirm(words: list[bytes], place: int, passage: int, item_id: int, item: list[bytes],
             answer: list[bytes], distinct: set[bytes], least: float,
             cosine: float) -> tuple | None:
    """The leak of an item near a place of a document, if its words bear it out.

    ``passage`` is where the passage that came close starts in the item.
    """
    start = max(0, place - len(item))
    near = words[start:place + PASSAGE_WORDS + len(item)]
    found = distinct.intersection(near)
    if len(found) < least:
        return None
    # A common subsequence is at most as long as the words that are there at all.
    present = [word in found for word in item]
    quoted = _holds_passage(words[max(0, place - PASSAGE_WORDS):place + 2 * PASSAGE_WORDS],
                            passage, item, present)
    if not quoted and sum(present) < LOOSE_SHARE * len(item):
        return None
    shared = common_subsequence(item, near) / len(item)
    if quoted or shared >= SURE_SHARE or shared >= LOOSE_SHARE and (
            common_subsequence(answer, near) >= ANSWER_SHARE * len(answer)):
        return item_id, float(cosine), shared, start
    return None


def _holds_passage(near: list[bytes], passage: int, item: list[bytes],
                   present: list[bool]) -> bool:
    """Whether a text has the item's words from around ``passage`` in their order.

    A quote may start between two passages, so the places half a step before
    and after are tried too.
    """
    last = max(0, len(item) - PASSAGE_WORDS)
    for first in {min(max(0, passage + shift), last) for shift in (-STEP // 2, 0, STEP // 2)}:
        part = slice(first, first + PASSAGE_WORDS)
        enough = SURE_SHARE * len(item[part])
        if sum(present[part]) >= enough and common_subsequence(item[part], near) >= enough:
            return True
    return False


def _leaks_of(documents: DataFrame, items: list[tuple[int, str]]) -> DataFrame:
    spark = documents.sparkSession
    context = spark.sparkContext
    texts = []
    for item_id, text in items:
        sentences = [plain_words(part) for part in text.replace(".", "\n").split("\n")]
        sentences = [sentence for sentence in sentences if sentence]
        if sentences:
            words = plain_words(text)
            texts.append((item_id, words, sentences[-1], set(words), _least_found(words)))
    vocabulary = {word: i for i, word in enumerate(sorted({w for t in texts for w in t[1]}))}
    if not vocabulary:
        return spark.createDataFrame([], LEAKS)

    counts = {row.term: row.n for row in documents.select("text").mapInPandas(
        _document_frequencies(context.broadcast(vocabulary)), "term int, n bigint")
        .groupBy("term").agg(F.sum("n").alias("n")).toLocalIterator()}
    seen = np.array([counts.get(i, 0) for i in range(len(vocabulary))])
    idf = np.log((1 + counts.get(-1, 0)) / (1 + seen)) + 1e-3

    rows, norms, owners, starts = [], [], [], []
    for owner, (_, words, *_) in enumerate(texts):
        for start in range(0, max(1, len(words) - STEP + 1), STEP):
            ids, times = np.unique([vocabulary[w] for w in words[start:start + PASSAGE_WORDS]],
                                   return_counts=True)
            weights = times * idf[ids]
            norms.append(float(np.linalg.norm(weights)))
            rows.append((ids.tolist(), (weights / norms[-1]).tolist()))
            owners.append(owner)
            starts.append(start)
    passages = spark.createDataFrame(rows, "terms array<int>, weights array<double>")
    basis = latent_terms(passages, len(vocabulary))
    queries = np.array([np.array(weights) @ basis[ids] for ids, weights in rows], np.float32)
    queries *= np.array(norms, np.float32)[:, None]
    lengths = np.maximum(np.linalg.norm(queries, axis=1), 1e-6)
    queries /= lengths[:, None]
    vectors = (idf[:, None] * basis).astype(np.float32)
    shared = context.broadcast((vocabulary, vectors, queries, lengths, owners, starts, texts))
    return documents.where("doc_id IS NOT NULL").mapInPandas(_search(shared), LEAKS)


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, cosine, shared, start`` of every item found in a document.

    An item is found where a document holds 32 words of it in a row, nearly so,
    or a paraphrase of all of it.
    ``shared`` is the part of the item's words that stand near word ``start``
    of the document in the item's order.

    Null and blank texts hold no items and null or blank items are in no text.
    Rows without a ``doc_id`` are counted for the frequencies but cannot be
    reported.  A repeated row is reported once per copy.  Other columns are
    ignored.
    """
    documents = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                                 F.col("text").cast("string").alias("text"))
    benchmark = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select(
        F.col("item_id").cast("bigint"), F.col("text").cast("string")).distinct()
    result, block = None, []
    for row in benchmark.toLocalIterator():
        block.append(tuple(row))
        if len(block) == BLOCK_ITEMS:
            part = _leaks_of(documents, block)
            result, block = part if result is None else result.union(part), []
    if block or result is None:
        part = _leaks_of(documents, block)
        result = part if result is None else result.union(part)
    return result
