"""Mix sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order. A document's
virtual finish time is the running size of its queue divided by the source's
weight; taking documents by ascending finish time until the budget is used
serves all queues in proportion to their weights. A queue that runs out is
read again, up to a limit, and what it can't give goes to the others.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlog.llm.common import stored

BUCKET_ROWS = 5_000
"""Expected documents of one source that are ordered in one task."""
SLOTS = 10_000
"""Parts of the budget by which the end of the mix is found."""


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def repeating_weights(sources: DataFrame, weights: list[float]) -> DataFrame:
    """Give the sources, by code point with null last, the listed weights in turn.

    The ordering takes one row per source.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    picked = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    return sources.withColumn("weight", picked.cast("double"))


def targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Add each source's ``target``: its part of ``share`` times all sizes.

    ``sources`` has ``source_size`` and ``weight``, one row per source. No
    target exceeds ``most`` times its source's size; the rest is shared anew by
    weight. The level at which all queues stop is the largest, over the sources
    ordered by how soon they run out, of (budget less what earlier ones give at
    most) / (weight of the others).
    """
    limit = F.col("source_size") * F.lit(float(most))
    soonest = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(0))
    before = soonest.rowsBetween(Window.unboundedPreceding, -1)
    after = soonest.rowsBetween(0, Window.unboundedFollowing)
    level = (
        F.sum("source_size").over(everything) * F.lit(float(share))
        - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    ) / F.sum("weight").over(after)
    return (
        sources.withColumn("_level", level)
        .withColumn("target", F.least(limit, F.max("_level").over(everything) * F.col("weight")))
        .drop("_level")
    )


def _cut(copies: DataFrame) -> tuple[int | None, float | None]:
    """The last ``slot`` that the budget reaches, and the last ``time`` that it reaches there.

    The slot is None if the budget has room for everything, the time if it has
    none for any copy of that slot.

    ``copies`` has ``time``, ``doc_id``, ``size``, ``slot`` and ``budget``. The
    slots are summed first, so only copies of the slot where the budget ends are
    put in order.
    """
    slots = copies.groupBy("slot").agg(F.sum("size").alias("_sum"), F.first("budget").alias("budget"))
    filled = slots.withColumn("_run", F.sum("_sum").over(Window.orderBy("slot")))
    last = filled.where(F.col("_run") > F.col("budget")).agg(
        F.min("slot"), F.min_by(F.col("budget") - F.col("_run") + F.col("_sum"), "slot")
    )
    slot, left = last.first()
    if slot is None:
        return None, None
    run = F.sum("size").over(Window.orderBy("time", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0))
    inside = copies.where(F.col("slot") == slot).withColumn("_run", run)
    return slot, inside.where(F.col("_run") <= left).agg(F.max("time")).first()[0]


def mix(docs: DataFrame, weights: list[float], share: float = 1.5, most: float = 2.0, seed: int = 7) -> DataFrame:
    """``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies`` and ``finish_time`` of every document.

    ``docs`` has the first three; other columns are left out. Every source is
    read up to ``most`` times, and each reading of a document has a finish time.
    Over all sources the readings are taken by ascending finish time until they
    hold ``share`` times all words. ``copies`` is how many of a document's are
    taken, 0 for one that is left out; ``finish_time`` is that of the first.
    ``target`` says what a source would get if documents could be divided.

    Order comes from a hash of the id, so reruns agree. A large source is cut by
    that hash into buckets that are ordered apart, so none needs a task of its
    own. Documents of size 0 cost nothing and are taken if their turn comes;
    those of a source without any words are taken once.
    """
    docs = stored(docs.select("doc_id", "source", "size"), "sizes")
    totals = docs.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.ceil(F.count("*") / F.lit(BUCKET_ROWS)).alias("_buckets"),
    )
    everything = Window.partitionBy(F.lit(0))
    budget = F.sum("source_size").over(everything) * F.lit(float(share))
    sources = (
        targets(repeating_weights(totals, weights), share, most)
        .withColumn("budget", budget)
        # While time passes by 1, at most the sum of the weights is served: no slot holds more than its part of the budget.
        .withColumn("_slot_time", F.col("budget") / F.sum("weight").over(everything) / SLOTS)
    )
    placed = (
        docs.withColumnRenamed("source", "_source")
        .join(sources, F.col("_source").eqNullSafe(F.col("source")))
        .drop("_source")
        .withColumn("_order", F.xxhash64(F.lit(seed), "doc_id"))
        .withColumn("_bucket", F.pmod("_order", F.col("_buckets")))
    )
    starts = (
        placed.groupBy("source", "_bucket")
        .agg(F.sum("size").alias("_sum"))
        .withColumn(
            "_before",
            F.sum("_sum").over(Window.partitionBy("source").orderBy("_bucket")) - F.col("_sum"),
        )
        .select(F.col("source").alias("_source"), F.col("_bucket").alias("_of"), "_before")
    )
    within = Window.partitionBy("source", "_bucket").orderBy("_order", "doc_id", "size")
    served = F.col("_before") + F.col("_run")
    readings = F.sequence(F.lit(0), F.lit(math.ceil(most) - 1))
    queued = stored(
        placed.withColumn("_run", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)))
        .join(starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_bucket") == F.col("_of")))
        .withColumn("_served", F.transform(readings, lambda n: served + n * F.col("source_size")))
        .withColumn("_served", F.filter("_served", lambda n: n <= F.col("source_size") * F.lit(float(most))))
        .withColumn("_times", F.transform("_served", lambda n: n / F.col("weight")))
        .select("doc_id", "source", "size", "source_size", "weight", "target", "budget", "_slot_time", "_times"),
        "queued",
    )

    def slot(time: Column) -> Column:
        return F.floor(time / F.col("_slot_time"))

    copies = queued.where("size > 0").withColumn("time", F.explode("_times")).withColumn("slot", slot(F.col("time")))
    last_slot, last_time = _cut(copies)
    in_time = F.col("_times")
    if last_slot is not None:
        in_time = F.filter(
            in_time, lambda t: (slot(t) < last_slot) | ((slot(t) == last_slot) & F.coalesce(t <= F.lit(last_time), F.lit(False)))
        )
    return (
        queued.withColumn("copies", F.when(F.col("source_size") == 0, 1).otherwise(F.size(in_time)).cast("long"))
        .select(
            "doc_id", "size", "source", "source_size", "weight", "target", "copies",
            F.get("_times", F.lit(0)).alias("finish_time"),
        )
    )


def mixed(docs: DataFrame, taken: DataFrame) -> DataFrame:
    """The documents that :func:`mix` takes, with all their columns, once for each copy.

    ``taken`` is its result for the same ``doc_id``. The copies are range-sorted
    by finish time. Rows that share an id are all taken as often as the one
    taken most.
    """
    pass_time = F.col("source_size") / F.col("weight")
    times = F.transform(F.sequence(F.lit(0), F.col("copies") - 1), lambda n: F.col("finish_time") + n * pass_time)
    plan = (
        taken.where("copies > 0")
        .groupBy(F.col("doc_id").alias("_id"))
        .agg(F.max_by(times, F.struct("copies", "finish_time")).alias("_times"))
    )
    return (
        docs.select("doc_id", F.struct("*").alias("_row"))  # whatever its columns are called
        .join(plan, F.col("doc_id").eqNullSafe(F.col("_id")))
        .withColumn("_time", F.explode("_times"))
        .orderBy("_time", "doc_id")
        .select("_row.*")
    )
