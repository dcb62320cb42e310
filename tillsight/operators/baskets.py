"""Basket analysis: sizes, co-occurring pairs, frequent itemsets and rules.

A basket is a distinct ``id`` text with the set of distinct item texts
sold under it.  Everything starts from the distinct (basket, item) pairs,
which removes repeated lines before any pairing and caps a basket at one
row per distinct item.  Steps that look at whole baskets take them gathered,
one row with an array of items per basket, so that they need no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.session import materialize


def basket_items(sales: DataFrame) -> DataFrame:
    """Distinct (id, item) pairs over rows with a non-null id and item."""
    return sales.where(F.col("id").isNotNull() & F.col("item").isNotNull()) \
        .select("id", "item").distinct()


def item_numbers(sales: DataFrame) -> DataFrame:
    """``item, number``: one number for every distinct non-null item text, in no order.

    Written once, so the numbers stay the same and Spark knows the size of the
    list when it joins it.
    """
    items = sales.select("item").where(F.col("item").isNotNull()).distinct()
    return materialize(items.select("item", F.monotonically_increasing_id().alias("number")),
                       "item-numbers")


def numbered(sales: DataFrame, numbers: DataFrame) -> DataFrame:
    """``id, item`` of the sales with each item's number instead of its text.

    Baskets of numbers take much less room than baskets of texts while they are
    gathered and shuffled.  Lines without an item are left out.
    """
    return sales.select("id", "item").join(numbers, "item") \
        .select("id", F.col("number").alias("item"))


def named(rows: DataFrame, numbers: DataFrame, *columns: str) -> DataFrame:
    """The rows with the item texts back in the given columns of item numbers."""
    for column in columns:
        names = numbers.select(F.col("number").alias(column), F.col("item").alias("_name"))
        rows = rows.join(names, column).withColumn(column, F.col("_name")).drop("_name")
    return rows


def gathered_baskets(sales: DataFrame) -> DataFrame:
    """``id, items, width``: every basket once, with its distinct non-null items in any order.

    Repeated lines are dropped before the shuffle, so a basket sends each task's
    distinct items only, however many lines it has.
    """
    return sales.where(F.col("id").isNotNull() & F.col("item").isNotNull()) \
        .groupBy("id").agg(F.collect_set("item").alias("items")) \
        .select("id", "items", F.size("items").alias("width"))


def item_baskets(baskets: DataFrame) -> DataFrame:
    """``item, baskets``: in how many gathered baskets each item is."""
    return baskets.select(F.explode("items").alias("item")).groupBy("item").agg(
        F.count(F.lit(1)).alias("baskets"))


def basket_sizes(sales: DataFrame) -> DataFrame:
    """How many baskets have each number of lines (repeated lines included)."""
    sizes = sales.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.count(F.lit(1)).alias("size"))
    return sizes.groupBy("size").agg(F.count(F.lit(1)).alias("baskets"))


def pair_counts(pairs_source: DataFrame) -> DataFrame:
    """Baskets holding both items, for every unordered pair seen together.

    Baskets are gathered once and yield each of their pairs once where they are
    read, so apart from the baskets only counts are shuffled.
    """
    firsts = gathered_baskets(pairs_source).where(F.col("width") > 1) \
        .select("items", F.posexplode("items").alias("at", "first"))
    pairs = firsts.select("first", F.explode(
        F.slice("items", F.col("at") + 2, F.size("items"))).alias("second"))
    return pairs.groupBy(F.least("first", "second").alias("item_a"),
                         F.greatest("first", "second").alias("item_b")) \
        .agg(F.count(F.lit(1)).alias("baskets"))


# Baskets with more items are dealt out anew before they make their pairs, so that
# those of one file do not all make them in one task.
_WIDE = 100


def pair_counts_among(baskets: DataFrame, items: DataFrame) -> DataFrame:
    """:func:`pair_counts` of gathered baskets, for pairs of the given (few) items only.

    All but very wide baskets make their pairs where they are read, so only
    counts are shuffled.
    """
    wanted = items.select("item")
    firsts = baskets.where((F.col("width") > 1) & (F.col("width") <= _WIDE)) \
        .select("items", F.posexplode("items").alias("at", "item")).join(wanted, "item")
    pairs = firsts.select(F.col("item").alias("first"), F.explode(
        F.slice("items", F.col("at") + 2, F.size("items"))).alias("item")).join(wanted, "item")
    narrow = pairs.groupBy(F.least("first", "item").alias("item_a"),
                           F.greatest("first", "item").alias("item_b")) \
        .agg(F.count(F.lit(1)).alias("baskets"))
    wide = pair_counts(baskets.where(F.col("width") > _WIDE)
                       .select("id", F.explode("items").alias("item")).join(wanted, "item"))
    return narrow.unionByName(wide).groupBy("item_a", "item_b").agg(
        F.sum("baskets").alias("baskets"))


def min_baskets_for(basket_count: int, share: float = 0.005, floor: int = 2) -> int:
    """Smallest whole number at least ``share`` times the baskets, and at least ``floor``."""
    # Exact integer arithmetic for the default share of 5 per 1000.
    if share == 0.005:
        need = -(-basket_count * 5 // 1000)
    else:
        need = math.ceil(share * basket_count)
    return max(floor, need)


def _written(df: DataFrame) -> DataFrame:
    """Write a level once to the shared checkpoint folder, cutting the lineage."""
    return materialize(df, "itemsets")


def frequent_itemsets(pairs_source: DataFrame, min_baskets: int) -> DataFrame:
    """Every item set contained in at least ``min_baskets`` baskets (Apriori).

    Level 1 counts baskets per item.  Level k joins the frequent (k-1)-sets
    sharing their first k-2 items into candidates, keeps candidates whose
    every (k-1)-subset is frequent, and counts the baskets that hold them.
    Baskets are written once as the sorted list of their frequent items, so a
    level reads them without a shuffle and sends only its counts on.
    """
    items = pairs_source.groupBy("item").agg(F.count(F.lit(1)).alias("baskets")) \
        .where(F.col("baskets") >= min_baskets)
    level = _written(items.select(F.array("item").alias("items"), "baskets"))
    # A frequent item is in at least min_baskets baskets, so there are at most
    # (pairs / min_baskets) of them, and no basket's list is longer than that.
    # The written width lets the Parquet reader skip baskets too small for a level.
    held = pairs_source.join(level.select(F.col("items")[0].alias("item")), "item") \
        .groupBy("id").agg(F.array_sort(F.collect_set("item")).alias("held"))
    baskets = _written(held.select("held", F.size("held").alias("width")).where("width > 1"))
    levels = [level]
    k = 1
    while True:
        k += 1
        if k == 2:
            # Pairs come straight from the baskets: no candidate step needed.
            firsts = baskets.select("held", F.posexplode("held").alias("at", "first"))
            sets = firsts.select("first", F.explode(
                F.slice("held", F.col("at") + 2, F.size("held"))).alias("second")) \
                .groupBy("first", "second").agg(F.count(F.lit(1)).alias("baskets")) \
                .select(F.array("first", "second").alias("items"), "baskets")
        else:
            cands = _written(_candidates(level, k))
            if cands.isEmpty():
                break
            # A basket meets the candidates that start with one of its items.
            wide = baskets.where(F.col("width") >= k).select("held", F.explode("held").alias("first"))
            sets = wide.join(cands.select("items", F.col("items")[0].alias("first")), "first") \
                .where(F.size(F.array_except("items", "held")) == 0) \
                .groupBy("items").agg(F.count(F.lit(1)).alias("baskets"))
        level = _written(sets.where(F.col("baskets") >= min_baskets))
        if level.isEmpty():
            break
        levels.append(level)
    out = levels[0]
    for extra in levels[1:]:
        out = out.unionByName(extra)
    return out.select("items", F.size("items").alias("size"), "baskets")


def _candidates(level: DataFrame, k: int) -> DataFrame:
    """Size-k candidate sets (k >= 3) from the frequent (k-1)-sets, Apriori-pruned."""
    left = level.select(F.col("items").alias("a"))
    right = level.select(F.col("items").alias("b"))
    prefix = k - 2
    # Equi-join on the shared (k-2)-prefix, then order the last items.
    joined = left.join(right, F.slice("a", 1, prefix) == F.slice("b", 1, prefix)) \
        .where(F.element_at("a", -1) < F.element_at("b", -1))
    cands = joined.select(F.concat("a", F.array(F.element_at("b", -1))).alias("items")) \
        .withColumn("cand", F.array_join("items", "\u0000"))
    # Every (k-1)-subset must be frequent: drop one position at a time.
    subsets = cands.select(
        "cand", "items",
        F.explode(F.sequence(F.lit(1), F.lit(k))).alias("_drop"))
    subsets = subsets.select(
        "cand", "items",
        F.filter("items", lambda x, i: i != F.col("_drop") - 1).alias("sub"))
    frequent = level.select(F.col("items").alias("sub"))
    kept = subsets.join(frequent, "sub", "left_semi").groupBy("cand", "items") \
        .agg(F.count(F.lit(1)).alias("_ok")).where(F.col("_ok") == k)
    return kept.select("items", "cand")


def association_rules(pairs: DataFrame, item_baskets: DataFrame, basket_count: int,
                      min_baskets: int) -> DataFrame:
    """Both directions of every pair bought together in at least ``min_baskets`` baskets.

    ``confidence`` is the share of the antecedent's baskets that also hold the
    consequent; ``lift`` divides it by the consequent's share of all baskets.
    """
    strong = pairs.where(F.col("baskets") >= min_baskets)
    both = strong.select(F.col("item_a").alias("antecedent"), F.col("item_b").alias("consequent"),
                         "baskets") \
        .unionByName(strong.select(F.col("item_b").alias("antecedent"),
                                   F.col("item_a").alias("consequent"), "baskets"))
    ante = item_baskets.select(F.col("item").alias("antecedent"),
                               F.col("baskets").alias("_ante"))
    cons = item_baskets.select(F.col("item").alias("consequent"),
                               F.col("baskets").alias("_cons"))
    rules = both.join(ante, "antecedent").join(cons, "consequent")
    confidence = F.col("baskets").cast("double") / F.col("_ante")
    return rules.select(
        "antecedent", "consequent", "baskets",
        confidence.alias("confidence"),
        (confidence / (F.col("_cons").cast("double") / F.lit(float(basket_count)))).alias("lift"))


def popular_items(pairs: DataFrame, basket_count: int, count: int) -> DataFrame:
    """``rank, item, share``: the ``count`` items in the most baskets, ranked from 1.

    ``share`` is the part of all baskets that hold the item; ties go to the first
    name.
    """
    return most_held(pairs.groupBy("item").agg(F.count(F.lit(1)).alias("baskets")),
                     basket_count, count)


def most_held(items: DataFrame, basket_count: int, count: int) -> DataFrame:
    """:func:`popular_items` from the baskets per item, as :func:`item_baskets` gives them."""
    top = items.orderBy(F.desc("baskets"), "item").limit(count)
    return top.select(F.row_number().over(Window.orderBy(F.desc("baskets"), "item")).alias("rank"),
                      "item", (F.col("baskets") / F.lit(basket_count)).alias("share"))


def most_popular_missing(basket_pairs: DataFrame, popular: DataFrame, k: int) -> DataFrame:
    """``id, item, share``: for every basket the ``k`` most popular items it lacks.

    ``popular`` must rank ``k`` more items than the largest basket holds.
    """
    return suggestions(gathered_baskets(basket_pairs), None, k, popular).select(
        "id", "item", F.col("confidence").alias("share"))


def completion_suggestions(basket_pairs: DataFrame, rules: DataFrame, k: int = 3,
                           popular: DataFrame | None = None) -> DataFrame:
    """:func:`suggestions` for baskets given as (id, item) rows."""
    return suggestions(gathered_baskets(basket_pairs), rules, k, popular)


def suggestions(baskets: DataFrame, rules: DataFrame | None, k: int = 3,
                popular: DataFrame | None = None) -> DataFrame:
    """Up to ``k`` items to suggest per gathered basket, from 'who buys A also buys B' rules.

    A basket's candidates are the consequents of rules whose antecedent it
    holds and whose consequent it lacks, scored by the best confidence (the
    share of baskets with the antecedent that also hold the item).  The ``k``
    most popular items that it lacks, scored by their share of all baskets, are
    candidates too, so a basket whose items have no rules still gets
    suggestions and a rule only wins where it beats plain popularity.
    Candidates rank by score, then lift, then name.

    Every task gets the rules and the popular items whole.  Both are short: rules
    exist for frequent pairs only, and the popular items need to outnumber those
    of the largest basket by ``k``.  Baskets are scored where they are read, so
    candidates are never shuffled.
    """
    score = _scorer(
        _columns(rules, "antecedent", "consequent", "confidence", "lift"),
        _columns(popular, "item", "share", "rank"), k)
    kind = baskets.schema["id"].dataType.simpleString()
    return baskets.select("id", "items").mapInArrow(
        score, f"id {kind}, pos bigint, item string, confidence double, lift double")


def _columns(table: DataFrame | None, *names: str) -> list[list]:
    """The columns of a short table as lists, empty ones if there is no table."""
    if table is None:
        return [[] for _ in names]
    rows = table.select(*names).toArrow()
    return [rows[name].to_pylist() for name in names]


# Candidates scored at once; bounds a task's memory when baskets or rules are many.
_CANDIDATES = 1_000_000


def _scorer(rules: list[list], popular: list[list], k: int) -> Callable:
    """The function behind :func:`suggestions` for batches of ``id, items``."""
    names = sorted({*rules[0], *rules[1], *popular[0]})
    code = {name: at for at, name in enumerate(names)}
    antecedent, consequent, by_rank = (
        np.array([code[name] for name in column], np.int64)
        for column in (rules[0], rules[1], popular[0]))
    order = np.argsort(antecedent, kind="stable")
    consequent = consequent[order]
    confidence, lift = (np.array(column, float)[order] for column in rules[2:])
    order = np.argsort(popular[2])
    by_rank, share = by_rank[order], np.array(popular[1], float)[order]
    n_rules = np.bincount(antecedent, minlength=len(names))
    first_rule = np.cumsum(n_rules) - n_rules
    rank = np.zeros(len(names), np.int64)  # 0: not among the popular items
    rank[by_rank] = np.arange(1, len(by_rank) + 1)

    def from_rules(basket: np.ndarray, item: np.ndarray) -> tuple[np.ndarray, ...]:
        many = n_rules[item]
        rule = np.repeat(first_rule[item] - np.cumsum(many) + many, many) + np.arange(many.sum())
        return np.repeat(basket, many), consequent[rule], confidence[rule], lift[rule]

    def from_popular(basket: np.ndarray, item: np.ndarray, n: int) -> Iterator[tuple]:
        # Of the ranks a basket holds, in order, the j-th has rank - j missing ones
        # below it.  So its i-th missing rank is i plus the held ranks with fewer
        # than i missing ones below them.
        held = np.sort((basket * (len(by_rank) + 1) + rank[item])[rank[item] > 0])
        basket, ranks = np.divmod(held, len(by_rank) + 1)
        below = ranks - 1 - (np.arange(len(held)) - np.searchsorted(basket, basket))
        for i in range(1, k + 1):
            missing = i + np.bincount(basket[below < i], minlength=n)
            found = np.flatnonzero(missing <= len(by_rank))
            at = missing[found] - 1
            yield found, by_rank[at], share[at], np.ones(len(at))

    def best(basket: np.ndarray, item: np.ndarray, n: int) -> tuple[np.ndarray, ...]:
        """Basket, place, item, confidence and lift of the best candidates of ``n`` baskets."""
        found = [from_rules(basket, item), *from_popular(basket, item, n)]
        owner, candidate, score, gain = (np.concatenate(column) for column in zip(*found))
        key = owner * len(names) + candidate
        lacking = np.flatnonzero(~np.isin(key, basket * len(names) + item))
        lacking = lacking[np.argsort(key[lacking], kind="stable")]
        key = key[lacking]
        starts = np.flatnonzero(np.diff(key, prepend=-1))
        score, gain = (np.maximum.reduceat(column[lacking], starts) for column in (score, gain))
        owner, candidate = np.divmod(key[starts], max(len(names), 1))
        order = np.lexsort((candidate, -gain, -score, owner))
        place = np.arange(len(order)) - np.searchsorted(owner, owner)  # owners are in order
        top = place < k
        order = order[top]
        return owner[order], place[top] + 1, candidate[order], score[order], gain[order]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, items = batch.column(0), batch.column(1)
            texts = items.flatten()
            vocabulary = pa.array(names, texts.type)
            item = np.asarray(pc.index_in(texts, value_set=vocabulary).fill_null(-1), np.int64)
            basket = np.repeat(np.arange(len(ids)), np.asarray(pc.list_value_length(items)))
            basket, item = basket[item >= 0], item[item >= 0]
            work = np.cumsum(k + np.bincount(basket, n_rules[item], len(ids)))
            cuts = np.flatnonzero(np.diff(work // _CANDIDATES)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(ids)]):
                part = slice(*np.searchsorted(basket, [start, end]))
                owner, place, found, *scores = best(basket[part] - start, item[part], end - start)
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(owner + start)), pa.array(place),
                     vocabulary.take(pa.array(found)), *map(pa.array, scores)],
                    ["id", "pos", "item", "confidence", "lift"])

    return score
