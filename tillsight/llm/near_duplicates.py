"""Near-duplicate documents by circulant MinHash.

A document is the set of its distinct five-word windows.  One permutation
places every window on a circle; a second one, read from places shifted by
one more step for each coordinate, gives all coordinates of the signature.
Bands of coordinates name buckets, documents that meet in a bucket are
compared on their full sets, and confirmed links are joined into components.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.components import connected_components
from tillsight.llm.words import mix64, window_hashes, word_hashes, words_of
from tillsight.session import discard, materialize

SHINGLE_WORDS = 5
# 32 bands of 8 coordinates: two sets of similarity 0.85 meet in no band with
# a probability of 4 in 100,000.
BANDS, BAND_ROWS = 32, 8
COORDINATES = BANDS * BAND_ROWS
# Coordinates agree in their last bit with probability (1 + similarity) / 2.
# At 0.85 that is 19 differing bits of 256 with a deviation of 4.2; pairs with
# more than 45 are not worth comparing.
MAX_DIFFERING_BITS = 45

# Up to so many document ids (16 MB) are sent to every executor to pick their
# texts from a scan; more are joined by a shuffle.
BROADCAST_IDS = 2_000_000
# Buckets in which more pairs than this would be compared are pruned first.
HEAVY_PAIRS = 1000

FEATURES = ("doc_id bigint, n_shingles bigint, digest binary, bits array<bigint>, "
            "buckets array<bigint>")


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the text's windows of five lower-cased words.

    A text with fewer words has one window, its whole word sequence; a null
    text or one without words has none.
    """
    hashes = word_hashes([word.lower() for word in words_of(text)])
    if len(hashes) == 0:
        return hashes
    size = min(SHINGLE_WORDS, len(hashes))
    # The width is part of the hash: "a b" is no window of a longer text.
    return np.unique(mix64(window_hashes(hashes, size), seed=size))


def signature(shingles: np.ndarray) -> np.ndarray:
    """Circulant MinHash coordinates of a non-empty set of 64-bit hashes."""
    places = (mix64(shingles, seed=77) >> np.uint64(32)).astype(np.uint32)
    # Steps of an odd stride visit every place of the circle before repeating.
    shifts = np.arange(COORDINATES, dtype=np.uint32) * np.uint32(0x9E3779B1)
    lowest = np.full(COORDINATES, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(places), 512):
        x = places[None, start:start + 512] + shifts[:, None]
        moved = np.empty_like(x)
        for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, None)):
            np.right_shift(x, np.uint32(shift), out=moved)
            np.bitwise_xor(x, moved, out=x)
            if factor:
                np.multiply(x, np.uint32(factor), out=x)
        np.minimum(lowest, x.min(axis=1), out=lowest)
    return lowest


def _features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    band_seeds = np.arange(BANDS, dtype=np.uint64)
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            shingles = shingle_set(text)
            if len(shingles) == 0:
                rows.append((doc_id, 0, None, None, None))
                continue
            coordinates = signature(shingles)
            bits = np.packbits((coordinates & 1).astype(np.uint8)).view(np.int64)
            buckets = band_seeds
            for column in coordinates.reshape(BANDS, BAND_ROWS).T:
                buckets = mix64(buckets ^ column.astype(np.uint64), seed=5)
            digest = hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()
            rows.append((doc_id, len(shingles), digest, bits, buckets.view(np.int64)))
        yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "digest", "bits", "buckets"])


def _sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"doc_id": batch["doc_id"],
                            "shingles": [shingle_set(text).tobytes() for text in batch["text"]]})


def _counted_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every window of a batch once, with its number of documents and one of them."""
    for batch in batches:
        sets = [np.frombuffer(packed, np.int64) for packed in batch["shingles"]]
        if sets:
            owners = np.repeat(batch["doc_id"].to_numpy(), [len(own) for own in sets])
            windows, first, n = np.unique(np.concatenate(sets), return_index=True,
                                          return_counts=True)
            yield pd.DataFrame({"shingle": windows, "doc_id": owners[first], "n": n})


def _linked(percent: int):
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = []
            for one, two in zip(batch["shingles_a"], batch["shingles_b"]):
                one, two = np.frombuffer(one, np.uint64), np.frombuffer(two, np.uint64)
                both = len(np.intersect1d(one, two, assume_unique=True))
                keep.append(100 * both >= percent * (len(one) + len(two) - both))
            yield batch.loc[keep, ["a", "b"]]
    return compare


def _plausible(percent: int) -> Column:
    """Whether sizes and sketch bits of rows ``a`` and ``b`` allow the similarity.

    The intersection is at most the smaller set.  ``own`` counts the windows
    that a row shares with no other row that has this count, so they are left
    out only where both have it.
    """
    differing = sum((F.bit_count(F.col("a_bits")[i].bitwiseXOR(F.col("b_bits")[i]))
                     for i in range(COORDINATES // 64)), F.lit(0))
    both = F.when(F.col("a_own").isNotNull() & F.col("b_own").isNotNull(),
                  F.least(F.col("a_n") - F.col("a_own"), F.col("b_n") - F.col("b_own"))
                  ).otherwise(F.least("a_n", "b_n"))
    return ((100 * both >= percent * (F.col("a_n") + F.col("b_n") - both))
            & (differing <= MAX_DIFFERING_BITS))


def _side(df: DataFrame, side: str) -> DataFrame:
    return df.select(F.col("doc_id").alias(side), F.col("n_shingles").alias(f"{side}_n"),
                     F.lit(None).cast("bigint").alias(f"{side}_own"),
                     F.col("bits").alias(f"{side}_bits"))


def _mixed_buckets(members: DataFrame, found: DataFrame) -> DataFrame:
    """Rows of buckets that hold classes outside the component of their first one.

    Adds each row's ``component`` and that of the bucket's first class, ``home``.
    """
    placed = (members.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
              .withColumn("component", F.coalesce("component", "doc_id")))
    home = placed.where("doc_id = lead").select("bucket", F.col("component").alias("home"))
    placed = placed.join(home, "bucket")
    outside = placed.where("component <> home").select("bucket").distinct()
    return placed.join(outside, "bucket", "left_semi")


def _own_windows(mixed: DataFrame, sets: DataFrame) -> DataFrame:
    """``doc_id, own`` for classes of buckets with many pairs left to compare.

    ``own`` counts the windows that no other of these classes has.  A near copy
    with too many changes of its own is thereby ruled out at once, not by
    comparing it with every member of its group.
    """
    outsiders = F.count_if(F.col("component") != F.col("home"))
    heavy = (mixed.groupBy("bucket").agg((F.count("*") * outsiders).alias("pairs"))
             .where(F.col("pairs") > HEAVY_PAIRS))
    crowded = mixed.join(heavy, "bucket", "left_semi").select("doc_id").distinct()
    windows = sets.join(crowded, "doc_id", "left_semi").mapInPandas(
        _counted_windows, "shingle bigint, doc_id bigint, n bigint")
    single = (windows.groupBy("shingle").agg(F.sum("n").alias("n"), F.min("doc_id")
                                             .alias("doc_id")).where("n = 1")
              .groupBy("doc_id").agg(F.count("*").alias("own")))
    return crowded.join(single, "doc_id", "left").select("doc_id", F.coalesce("own", F.lit(0))
                                                         .alias("own"))


def near_duplicates(documents: DataFrame, percent: int = 85) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every document.

    Documents are linked when the intersection of their window sets is at
    least ``percent`` hundredths of the union; ``component_id`` is the
    smallest ``doc_id`` that links lead to, and ``kept`` marks that document.

    Equal sets are one class and are compared once.  In each bucket every
    class is compared with the bucket's first one; only classes that this
    leaves outside the first one's component are compared with the others, so
    a bucket of thousands of near copies costs about as many comparisons as
    it has members.

    Null and blank texts have no windows and link with nothing.  Rows that
    repeat a ``doc_id`` count as one document, with the set whose digest is
    smallest; rows without a ``doc_id`` cannot be referred to and are left out.
    Other columns are ignored.
    """
    documents = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                                 F.col("text").cast("string").alias("text")).where(
                                     "doc_id IS NOT NULL")
    features = materialize(documents.mapInPandas(_features, FEATURES), "signatures")
    single = features.groupBy("doc_id").agg(
        F.min(F.struct(F.col("digest").isNull(), "digest", "n_shingles")).alias("best")).select(
            "doc_id", "best.digest", "best.n_shingles")
    single = materialize(single, "classes")
    first = (single.where("digest IS NOT NULL").groupBy("digest")
             .agg(F.min("doc_id").alias("class_id")))
    classes = materialize(
        features.join(first, (features.doc_id == first.class_id)
                      & (features.digest == first.digest), "left_semi")
        .dropDuplicates(["doc_id"]), "classes")

    rows = classes.select(F.explode("buckets").alias("bucket"), "doc_id")
    shared = (rows.groupBy("bucket").agg(F.min("doc_id").alias("lead"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    members = materialize(rows.join(shared, "bucket"), "buckets")
    wanted_ids = materialize(members.select("doc_id").distinct(), "wanted")
    wanted = F.broadcast(wanted_ids) if wanted_ids.count() <= BROADCAST_IDS else wanted_ids
    sets = materialize(
        documents.join(wanted, "doc_id", "left_semi").mapInPandas(
            _sets, "doc_id bigint, shingles binary").dropDuplicates(["doc_id"]), "sets")

    def confirmed(pairs: DataFrame) -> DataFrame:
        return (pairs.select("a", "b")
                .join(sets.toDF("a", "shingles_a"), "a").join(sets.toDF("b", "shingles_b"), "b")
                .mapInPandas(_linked(percent), "a bigint, b bigint"))

    leads = (members.where("doc_id <> lead").select(F.col("lead").alias("a"),
                                                    F.col("doc_id").alias("b")).distinct()
             .join(_side(classes, "a"), "a").join(_side(classes, "b"), "b")
             .where(_plausible(percent)))
    links = materialize(confirmed(leads), "links")
    found = connected_components(links)

    mixed = materialize(
        _mixed_buckets(members, found)
        .join(classes.select("doc_id", "n_shingles", "bits", "buckets"), "doc_id"), "outsiders")
    mixed = mixed.join(_own_windows(mixed, sets), "doc_id", "left")
    one = mixed.where("component <> home").select(
        "bucket", F.col("doc_id").alias("a"), F.col("component").alias("a_component"),
        F.col("n_shingles").alias("a_n"), F.col("own").alias("a_own"),
        F.col("bits").alias("a_bits"), F.col("buckets").alias("a_buckets"))
    two = mixed.where("doc_id <> lead").select(
        "bucket", F.col("doc_id").alias("b"), F.col("component").alias("b_component"),
        F.col("n_shingles").alias("b_n"), F.col("own").alias("b_own"),
        F.col("bits").alias("b_bits"), F.col("buckets").alias("b_buckets"),
        (F.col("component") != F.col("home")).alias("b_outside"))
    # Two classes of different components are a candidate in every bucket they
    # share; the lowest of these stands for all.
    rest = (one.join(two, "bucket")
            .where("a_component <> b_component AND (NOT b_outside OR a < b)")
            .where(_plausible(percent)
                   & (F.col("bucket") == F.array_min(F.array_intersect("a_buckets", "b_buckets"))))
            .select("a", "b"))
    more = materialize(confirmed(rest), "links")
    final = connected_components(found.toDF("a", "b").union(more))
    discard(features, classes, members, wanted_ids, sets, links, mixed, more)

    by_class = (first.join(final.withColumnRenamed("node", "class_id"), "class_id", "left")
                .select("digest", F.coalesce("component", "class_id").alias("component_id")))
    return (single.join(by_class, "digest", "left")
            .select("doc_id", "n_shingles",
                    F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
