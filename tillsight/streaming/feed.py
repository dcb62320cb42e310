"""Running results from the till feed with Structured Streaming.

The feed arrives as Parquet files of sale messages in the order the
collector received them.  Tills resend about one message in a hundred; a
resend is an exact copy (same ``msg_id``) that may arrive much later.

Resends are dropped by ``msg_id`` with Spark's streaming deduplication.
Nothing is assumed about arrival order, so every id seen is kept in state
(one small key per message, best held in the RocksDB state store, which
spills to local disk and checkpoints incrementally).  Sale-time lateness does
not matter here: a message counts however long after the sale it comes.

Small aggregated results are kept as snapshots: each micro-batch merges the
rows it updated into the previous batch's snapshot (replacing updated keys,
adding new ones) and writes ``<target>/snapshot=<batch id>``, overwriting
on a retry of the same batch.  A snapshot has one row per day or item, so
a batch costs the size of the result, not of the history.  Results that grow
with the history (baskets, hours) are kept as the changes of every batch.
Append-only results use Spark's file sink, which commits each batch once.
With the checkpoint folder kept, a stopped query restarts where it left off
without losing or repeating a message.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillsight.functions.dates import sale_timestamp
from tillsight.operators.approx import distinct_estimate
from tillsight.operators.ranking import top_k_per_group
from tillsight.session import read_stored
from tillsight.sources.tables import FEED_SCHEMA


def feed_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """The feed folder as a stream of messages."""
    reader = spark.readStream.schema(FEED_SCHEMA).format("parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.load(folder)


def unique_messages(feed: DataFrame) -> DataFrame:
    """Each message once: resent copies (same ``msg_id``) dropped.

    The ids of all messages are kept in state, which is exact whatever the
    arrival order.
    """
    return feed.dropDuplicates(["msg_id"])


# ---------------------------------------------------------------- snapshot sink

def _snapshot(target: str, batch_id: int) -> str:
    return f"{target}/snapshot={batch_id}"


def replace_keys(keys: list[str]) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Merge rule: updated rows replace the previous rows of their keys (nulls match)."""
    def merge(previous: DataFrame, updates: DataFrame) -> DataFrame:
        same = [previous[k].eqNullSafe(updates[k]) for k in keys]
        cond = same[0]
        for more in same[1:]:
            cond = cond & more
        kept = previous.join(updates, cond, "left_anti")
        return kept.unionByName(updates.select(*previous.columns))
    return merge


def to_snapshots(updates: DataFrame, schema: str, merge: Callable[[DataFrame, DataFrame], DataFrame],
                 target: str, checkpoint: str) -> DataStreamWriter:
    """Merge each micro-batch's updated rows into the result snapshot."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous = read_stored(spark, _snapshot(target, batch_id - 1), schema)
        merged = merge(previous, batch.select(*previous.columns))
        merged.write.mode("overwrite").parquet(_snapshot(target, batch_id))

    return (updates.writeStream.outputMode("update").foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint))


def current_snapshot(spark: SparkSession, target: str, schema: str) -> DataFrame:
    """The latest snapshot below ``target``; empty before the first batch."""
    files = read_stored(spark, target, schema).inputFiles()
    ids = {int(part.split("=", 1)[1]) for f in files for part in f.split("/")
           if part.startswith("snapshot=")}
    if not ids:
        return spark.createDataFrame([], schema)
    return read_stored(spark, _snapshot(target, max(ids)), schema)


def to_table(rows: DataFrame, target: str, checkpoint: str) -> DataStreamWriter:
    """Append rows to a Parquet table with Spark's exactly-once file sink."""
    return (rows.writeStream.outputMode("append").format("parquet")
            .option("path", target).option("checkpointLocation", checkpoint))


def _start(writer: DataStreamWriter, spark: SparkSession | None, state_partitions: int | None):
    """Start a query, with ``state_partitions`` shuffle partitions on its first start.

    A streaming query fixes its state partitions when it first starts (later
    restarts keep them) and runs without adaptive coalescing, so the count
    should fit the stream rather than the session's batch default.  The
    session setting is changed only while the query starts: Spark copies the
    session for the query before ``start`` returns.
    """
    if state_partitions is None or spark is None:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, before)


def run_available(writer: DataStreamWriter, spark: SparkSession | None = None,
                  state_partitions: int | None = None) -> None:
    """Process everything that has arrived, then stop (one restart per call)."""
    _start(writer.trigger(availableNow=True), spark, state_partitions).awaitTermination()


def run_every(writer: DataStreamWriter, interval: str = "1 minute",
              spark: SparkSession | None = None, state_partitions: int | None = None):
    """Start the query for good, one micro-batch per ``interval``; returns the handle."""
    return _start(writer.trigger(processingTime=interval), spark, state_partitions)


# ---------------------------------------------------------------- jobs

def feed_to_table(feed: DataFrame, target: str, checkpoint: str) -> DataStreamWriter:
    """Append every message once, all six columns unchanged, to a sales table."""
    return to_table(unique_messages(feed), target, checkpoint)


DAILY_COUNTS_SCHEMA = "date string, n bigint"


def daily_counts(feed: DataFrame, target: str, checkpoint: str) -> DataStreamWriter:
    """Messages per sale day, each ``msg_id`` counted once, however late."""
    counts = unique_messages(feed).groupBy("date").agg(F.count(F.lit(1)).alias("n"))
    return to_snapshots(counts, DAILY_COUNTS_SCHEMA, replace_keys(["date"]), target, checkpoint)


ITEM_COUNTS_SCHEMA = "item string, n bigint"


def item_counts(feed: DataFrame, target: str, checkpoint: str) -> DataStreamWriter:
    """Messages per item text (null items as one row), each ``msg_id`` once."""
    counts = unique_messages(feed).groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    return to_snapshots(counts, ITEM_COUNTS_SCHEMA, replace_keys(["item"]), target, checkpoint)


DAILY_ITEMS_SCHEMA = "date string, items array<string>"


def daily_items(feed: DataFrame, target: str, checkpoint: str) -> DataStreamWriter:
    """Distinct non-null items per sale day; resends cannot change a set."""
    sets = feed.groupBy("date").agg(F.array_sort(F.collect_set("item")).alias("items"))
    return to_snapshots(sets, DAILY_ITEMS_SCHEMA, replace_keys(["date"]), target, checkpoint)


DAILY_TOP_ITEM_SCHEMA = "date string, item string, n bigint"


def _keep_top(previous: DataFrame, updates: DataFrame) -> DataFrame:
    """New top item per day from the previous tops and the updated (day, item) counts.

    Counts only grow, so an item not updated in this batch cannot overtake
    the previous top of its day: the previous top and the day's updated items
    are the only candidates.  Ties go to the first item in code-point order.
    """
    candidates = previous.unionByName(updates)
    return top_k_per_group(candidates, "date", "item", 1).select("date", "item", "n")


def daily_top_item(feed: DataFrame, target: str, checkpoint: str) -> DataStreamWriter:
    """The best-selling item of each sale day, each ``msg_id`` counted once."""
    named = unique_messages(feed).where(F.col("item").isNotNull())
    counts = named.groupBy("date", "item").agg(F.count(F.lit(1)).alias("n"))
    return to_snapshots(counts, DAILY_TOP_ITEM_SCHEMA, _keep_top, target, checkpoint)


APPROX_DAILY_BASKETS_SCHEMA = "date string, est bigint"


def approx_daily_baskets(feed: DataFrame, target: str, checkpoint: str) -> DataStreamWriter:
    """Estimated distinct baskets per sale day; one fixed-size sketch per day in state."""
    estimates = feed.groupBy("date").agg(distinct_estimate("id").alias("est"))
    return to_snapshots(estimates, APPROX_DAILY_BASKETS_SCHEMA, replace_keys(["date"]),
                        target, checkpoint)


# ---------------------------------------------------------------- results too large to rewrite

def to_changes(updates: DataFrame, target: str, checkpoint: str,
               prepare: Callable[[DataFrame], DataFrame] = lambda batch: batch) -> DataStreamWriter:
    """Keep each micro-batch's updated rows as ``<target>/batch=<batch id>``.

    A batch costs what it changed, however long the history; readers combine the
    batches.  A retried batch writes the same folder again.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        prepare(batch).write.mode("overwrite").parquet(f"{target}/batch={batch_id}")

    return (updates.writeStream.outputMode("update").foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint))


BASKETS_SCHEMA = ("id string, date string, time string, items array<string>, lines bigint, "
                  "last_sent_at timestamp")


def baskets(feed: DataFrame, target: str, checkpoint: str) -> DataStreamWriter:
    """Whole baskets, updated whenever another of their messages arrives.

    A basket keeps the set of its messages as state.  Copies of a message are
    equal, so the set holds it once and no list of all ids seen is needed.
    """
    message = F.struct("date", "time", "msg_id", "sent_at", "item")
    held = feed.groupBy("id").agg(F.array_sort(F.collect_set(message)).alias("messages"))
    first = F.col("messages")[0]
    items = F.array_sort(F.filter("messages.item", lambda item: item.isNotNull()))
    rows = held.select("id", first["date"].alias("date"), first["time"].alias("time"),
                       items.alias("items"), F.size("messages").cast("bigint").alias("lines"),
                       F.array_max("messages.sent_at").alias("last_sent_at"))
    return to_changes(rows, target, checkpoint)


def current_baskets(spark: SparkSession, target: str) -> DataFrame:
    """Every basket as of the last message about it."""
    stored = read_stored(spark, target, f"{BASKETS_SCHEMA}, batch bigint")
    names = [column for column in stored.columns if column not in ("id", "batch")]
    return stored.groupBy("id").agg(F.max_by(F.struct(*names), "batch").alias("latest")).select(
        "id", "latest.*")


HOURLY_SCHEMA = "hour_start timestamp, item string, n bigint, late bigint, last_sent_at timestamp"
# How long after an hour its counts are taken as complete.
HOUR_LATENESS = "2 hours"


def windowed_item_counts(feed: DataFrame, target: str, checkpoint: str,
                         lateness: str = HOUR_LATENESS) -> DataStreamWriter:
    """Item counts per hour of sale time; every message counts once, however late.

    Each micro-batch adds the counts of its new messages, so the stream keeps
    no counts in its state.  ``late`` counts the messages sent more than
    ``lateness`` after the end of their hour.  Messages without a real sale time
    count under a null hour.
    """
    hour = F.date_trunc("hour", sale_timestamp("date", "time"))

    def added(batch: DataFrame) -> DataFrame:
        closing = F.col("hour_start") + F.expr(f"INTERVAL 1 hour + INTERVAL {lateness}")
        return batch.withColumn("hour_start", hour).groupBy("hour_start", "item").agg(
            F.count(F.lit(1)).alias("n"), F.count_if(F.col("sent_at") > closing).alias("late"),
            F.max("sent_at").alias("last_sent_at"))

    return to_changes(unique_messages(feed), target, checkpoint, added)


def hourly_item_counts(spark: SparkSession, target: str,
                       lateness: str = HOUR_LATENESS) -> DataFrame:
    """``hour_start, hour_end, item, n, late, closed`` as of all messages so far.

    An hour is closed once the newest message was sent ``lateness`` after its
    end.  ``n - late`` is the count with which it closed; late messages still
    correct ``n`` afterwards.
    """
    added = read_stored(spark, target, f"{HOURLY_SCHEMA}, batch bigint")
    newest = added.agg(F.max("last_sent_at").alias("newest"))  # one row
    counts = added.groupBy("hour_start", "item").agg(F.sum("n").alias("n"),
                                                     F.sum("late").alias("late"))
    hour_end = F.col("hour_start") + F.expr("INTERVAL 1 hour")
    closed = hour_end + F.expr(f"INTERVAL {lateness}") <= F.col("newest")
    return counts.join(F.broadcast(newest)).select(
        "hour_start", hour_end.alias("hour_end"), "item", "n", "late",
        F.coalesce(closed, F.lit(False)).alias("closed"))
