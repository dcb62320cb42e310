"""Keyed aggregation: counts, value lists and gathered collections.

Every operator aggregates on the map side first (Spark's partial
``HashAggregate`` / ``ObjectHashAggregate``), so a hot key - one item or
day holding a large share of all rows - costs one small partial row per
task, not a shuffle of its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def count_by(df: DataFrame, *keys: str, name: str = "n") -> DataFrame:
    """Rows per distinct key; nulls form their own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def distinct_values(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Distinct non-null values per key, sorted ascending; ``[]`` when all are null.

    ``collect_set`` deduplicates inside each task before the shuffle, so the
    exchanged data is bounded by the distinct values per key and task.
    """
    return df.groupBy(key).agg(F.array_sort(F.collect_set(value)).alias(name))


def values_with_repeats(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Every non-null value per key, repeats kept, sorted ascending.

    Values are counted per (key, value) first and the list is rebuilt from
    the sorted counts with ``array_repeat``: the shuffles carry one row per
    distinct pair, so a hot key never moves its raw rows.  Only the final
    array, which the result itself needs, is as long as the key's rows.
    """
    counted = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    entries = counted.groupBy(key).agg(
        F.array_sort(F.collect_list(
            F.when(F.col(value).isNotNull(),
                   F.struct(F.col(value).alias("v"), F.col("_n").alias("n"))))).alias("_e"))
    return entries.select(
        key,
        F.flatten(F.transform("_e", lambda e: F.array_repeat(e["v"], e["n"].cast("int"))))
        .alias(name))


def count_and_distinct(df: DataFrame, key: str, distinct_of: str,
                       lines: str = "lines", distinct: str = "distinct") -> DataFrame:
    """Rows and exact distinct non-null values of ``distinct_of`` per key."""
    return df.groupBy(key).agg(
        F.count_distinct(distinct_of).alias(distinct),
        F.count(F.lit(1)).alias(lines))


def gather_list(counts: DataFrame, key: str, value: str = "n",
                name: str = "entries") -> DataFrame:
    """All (key, value) rows as one sorted array in exactly one row.

    Meant for aggregated input (one row per key).  Sorted by key with the
    null key first; an empty input gives one row holding ``[]``.
    """
    return counts.agg(
        F.coalesce(F.array_sort(F.collect_list(F.struct(key, value))),
                   F.array().cast(f"array<struct<{key}:string,{value}:bigint>>"))
        .alias(name))


def gather_map(counts: DataFrame, key: str, value: str = "n",
               name: str = "counts") -> DataFrame:
    """All non-null (key, value) rows as one map in exactly one row; ``{}`` when empty."""
    pairs = F.collect_list(F.when(F.col(key).isNotNull(), F.struct(key, value)))
    return counts.agg(F.map_from_entries(pairs).alias(name))


def sum_grouped(grouped: DataFrame, key: str, values: str, name: str = "n") -> DataFrame:
    """Total of an already grouped array of integers per row, the key kept.

    For data that arrives grouped; for raw rows, :func:`count_by` or a
    ``sum`` aggregation combine partial totals before the shuffle instead.
    """
    total = F.aggregate(values, F.lit(0).cast("long"), lambda acc, v: acc + v.cast("long"))
    return grouped.select(key, total.alias(name))
