"""Mixing sources by temperature, within a budget of passes.

A source's target weight is its share of all tokens raised to an exponent
between 0 (all sources alike) and 1 (as they come).  The exponent is found by
bisection: the most even mixture in which no source is repeated more often
than allowed.  The weights are then realised by giving every source its budget
of tokens, taken from random permutations of its documents in blocks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.session import materialize

MAX_PASSES = 2.0
# Documents per block on average; a block is ordered within one task.
BLOCK_DOCUMENTS = 10_000


def tempered(tokens: dict, exponent: float) -> dict:
    """Normalised weights of sources whose token shares are raised to ``exponent``."""
    total = sum(tokens.values())
    raised = {source: (n / total) ** exponent for source, n in tokens.items() if n}
    whole = sum(raised.values())
    return {source: value / whole for source, value in raised.items()}


def entropy(weights: dict) -> float:
    return -sum(w * math.log(w) for w in weights.values() if w)


def _passes(tokens: dict, weights: dict) -> dict:
    """Passes over each source when the least repeated one is taken just once."""
    ratio = {source: weights[source] / tokens[source] for source in weights}
    least = min(ratio.values(), default=1)
    return {source: value / least for source, value in ratio.items()}


def mixing_exponent(tokens: dict, max_passes: float = MAX_PASSES,
                    target_entropy: float | None = None) -> float:
    """Exponent that meets the target entropy, as far as the limit on passes allows.

    Entropy and the number of passes both fall as the exponent rises to 1;
    without a target the most even mixture within the limit is taken.
    """
    def allowed(exponent: float) -> bool:
        weights = tempered(tokens, exponent)
        return (max(_passes(tokens, weights).values(), default=1) <= max_passes
                and (target_entropy is None or entropy(weights) <= target_entropy))

    low, high = 0.0, 1.0
    if allowed(low):
        return low
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (low, middle) if allowed(middle) else (middle, high)
    return high


def mix_sources(documents: DataFrame, max_passes: float = MAX_PASSES,
                target_entropy: float | None = None, seed: int = 0) -> DataFrame:
    """``doc_id, source, n_tokens, copies, block, place`` for every document.

    ``copies`` is how often the document is used (once at least, at most
    ``max_passes`` rounded up); a source's tokens times copies follow its
    target weight to within a document per block.  ``block`` and ``place``
    give its place in the order of the mixture.  Tokens are counted as words.

    A null source is a source of its own.  Null and blank texts have no tokens
    and are used once.  Repeated rows are mixed as separate documents.
    """
    words = F.regexp_count(F.coalesce(F.col("text").cast("string"), F.lit("")),
                           F.lit(r"[^\x20\x09-\x0D]+"))
    rows = materialize(documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.col("source").cast("string")
        .alias("source"), words.cast("bigint").alias("n_tokens")), "tokens")
    # One row per source: the list of sources is a setting of the collection,
    # not data that grows with it.
    sources = rows.groupBy("source").agg(F.sum("n_tokens").alias("tokens"),
                                         F.count("*").alias("n")).collect()
    tokens = {row.source: row.tokens for row in sources}
    weights = tempered(tokens, mixing_exponent(tokens, max_passes, target_entropy))
    passes = _passes(tokens, weights)
    plan = documents.sparkSession.createDataFrame(
        [(row.source, float(passes.get(row.source, 1.0)),
          max(1, math.ceil(row.n / BLOCK_DOCUMENTS))) for row in sources],
        "source string, passes double, blocks int")

    # The random key permutes documents; the block is its leading part, so a
    # large source is ordered block by block, in as many tasks as it has blocks.
    key = F.xxhash64(F.lit(seed), "doc_id", "n_tokens")
    dealt = (rows.join(F.broadcast(plan), rows.source.eqNullSafe(plan.source))
             .select(rows.doc_id, rows.source, rows.n_tokens, "passes",
                     F.pmod(key, "blocks").cast("int").alias("block"),
                     F.xxhash64(F.lit(seed + 1), "doc_id", "n_tokens").alias("key")))
    block = Window.partitionBy("source", "block")
    ordered = block.orderBy("key", "doc_id", "n_tokens")
    before = F.coalesce(F.sum("n_tokens").over(
        ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    budget = (F.col("passes") - F.floor("passes")) * F.sum("n_tokens").over(block)
    extra = (before + F.col("n_tokens") / 2 < budget).cast("int")
    return dealt.select("doc_id", "source", "n_tokens",
                        (F.floor("passes").cast("int") + extra).alias("copies"), "block",
                        F.row_number().over(ordered).alias("place"))
