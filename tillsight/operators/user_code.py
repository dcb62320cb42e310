"""Running user-written Python on a DataFrame through Spark's Python paths.

Four shapes of user code, each on the cheapest path Spark offers for it:

* a per-row function (one value in, one value out) runs as an
  Arrow-batched Python UDF;
* a table function (one row in, zero or more rows out) runs as a Python
  UDTF joined laterally to its input;
* a batch function (a pandas batch in, a pandas batch out) runs through
  ``mapInPandas``;
* a combining aggregate (an associative, commutative merge of values) runs
  in two stages, a partial merge inside every task and a final merge after
  a shuffle on the key, like Spark's own partial aggregation: a hot key
  sends one partial value per task across the network, not its rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


# Partial results that a task of combine_per_key holds before it merges or passes them on.
HELD_PARTIALS = 200_000


def map_values(df: DataFrame, fn: Callable, column: str, output: str,
               return_type: DataType | str, keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` columns plus ``output = fn(column)`` for every row."""
    user_fn = F.udf(fn, return_type, useArrow=True)
    return df.select(*keep, user_fn(F.col(column)).alias(output))


def map_batches(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame],
                schema: str) -> DataFrame:
    """Apply ``fn`` to every pandas batch; its output rows must match ``schema``.

    The result must not depend on how rows are batched, so ``fn`` may only
    look at one row at a time (it may do so vectorised).
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)

    return df.mapInPandas(run, schema)


def table_function(df: DataFrame, udtf, column: str) -> DataFrame:
    """Rows produced by the Python UDTF ``udtf`` for each value of ``column``."""
    return df.lateralJoin(udtf(F.col(column).outer())).drop(column)


def combine_per_key(df: DataFrame, key: str, value: str,
                    merge: Callable[[pd.Series], object],
                    key_type: str, value_type: str, output: str | None = None) -> DataFrame:
    """One row per distinct ``key`` (null included) with ``merge`` of its values.

    ``merge`` takes a pandas Series of values or partial results and returns
    one value; it must be associative and commutative, because partial
    results are merged in whatever order tasks finish.  A task holds a bounded
    number of partial results, however many keys there are.
    """
    output = output or value
    schema = f"{key} {key_type}, {output} {value_type}"

    def merge_frame(frame: pd.DataFrame, column: str) -> pd.DataFrame:
        grouped = frame.groupby(key, dropna=False, sort=False)[column].agg(merge)
        return pd.DataFrame({key: grouped.index.to_list(), output: grouped.to_list()})

    def merge_parts(parts: list[pd.DataFrame]) -> pd.DataFrame:
        return merge_frame(pd.concat(parts, ignore_index=True), output)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts: list[pd.DataFrame] = []
        for batch in batches:
            parts.append(merge_frame(batch, value))
            if sum(map(len, parts)) > HELD_PARTIALS:
                parts = [merge_parts(parts)]
                if 2 * len(parts[0]) > HELD_PARTIALS:  # many keys: leave the rest to the end
                    yield parts.pop()
        if parts:
            yield merge_parts(parts)

    def final(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None  # the last key so far may go on in the next batch
        for batch in batches:
            merged = merge_parts([batch] if last is None else [last, batch])
            last = merged[-1:]
            if len(merged) > 1:
                yield merged[:-1]
        if last is not None:
            yield last

    partials = df.select(key, value).mapInPandas(partial, schema)
    return partials.repartition(key).sortWithinPartitions(key).mapInPandas(final, schema)
