"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in a shuffled but fixed order, repeated up to
``max_repeats`` times. A queued document gets a virtual finish time: the tokens its source
has queued up to and including it, divided by the source's weight. Taking documents of all
sources by finish time serves each source in proportion to its weight, and a source that
runs dry leaves its share to the others. The mix is that global order cut at the budget.

Running totals are taken in two levels, first over ranges of the order and then within a
range, so no source and no cut passes through one task. Only DataFrame operations are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.textbytes import read_documents

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
RANGES = 1 << 16  # ranges of finish times whose totals are summed before rows are


def running_total(df: DataFrame, keys: list[str], order: list[str], range_of: Column,
                  value: str, name: str) -> DataFrame:
    """Add ``name``, the sum of ``value`` over the rows of the same keys up to this row, and
    ``<name>_at``, the number of the row within its range.

    ``range_of`` must not fall along ``order``. Rows of one range are summed together and
    the ranges by their totals, so a task holds one range at most.
    """
    ranged = df.withColumn("_range", range_of)
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = (ranged.groupBy(*keys, "_range").agg(F.sum(value).alias("_sum"))
              .withColumn("_before", F.coalesce(F.sum("_sum").over(before), F.lit(0)))
              .drop("_sum"))
    within = Window.partitionBy(*keys, "_range").orderBy(*order)
    up_to_row = within.rowsBetween(Window.unboundedPreceding, 0)
    return (ranged.withColumn("_within", F.sum(value).over(up_to_row))
            .withColumn(f"{name}_at", F.row_number().over(within))
            .join(totals, [*keys, "_range"])
            .withColumn(name, F.col("_before") + F.col("_within"))
            .drop("_range", "_before", "_within"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Per source: weight and target, with the whole corpus size as the budget.

    ``sizes`` has one row per source (``_source``, ``source_size``). Sources in code point
    order, NULL last, take the weights in turn. A target ends at ``max_repeats`` times the
    size of its source; what is over is shared again by weight. Sorted by the level at which
    they fill up, the sources before some point are full and the rest share what is left; that
    point is where the share per weight is largest.
    """
    everywhere = Window.partitionBy(F.lit(0))
    by_name = everywhere.orderBy(F.col("_source").asc_nulls_last())
    number = (F.row_number().over(by_name) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]), number.cast("int") + 1)
    by_level = everywhere.orderBy("_level", F.col("_source").asc_nulls_last())
    full_before = F.coalesce(F.sum("_limit").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    share = (F.sum("source_size").over(everywhere) - F.col("_full")) / F.col("_open")
    return (sizes.withColumn("weight", weight)
            .withColumn("_limit", F.col("source_size") * F.lit(float(max_repeats)))
            .withColumn("_level", F.col("_limit") / F.col("weight"))
            .withColumn("_full", full_before).withColumn("_open", open_weight)
            .withColumn("_share", share)
            .withColumn("_final", F.max("_share").over(everywhere))
            .withColumn("target", F.least("_limit", F.col("_final") * F.col("weight")))
            .select("_source", "source_size", "weight", "target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                max_repeats: int = MAX_REPEATS) -> DataFrame:
    """How often each document goes into the mix.

    ``docs`` needs doc_id, text and source. One row per document: doc_id, source, size
    (words; 0 for NULL or empty text), source_size, target, repeats (times the mix takes the
    document) and taken (``size * repeats``). Documents of size 0 cost nothing and are taken once.
    The order depends on doc_id alone, so reruns agree; rows repeated in the input are
    queued one by one. An empty table gives an empty result.
    """
    sized = docs.select("doc_id", F.col("source").alias("_source"),
                        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    sized = sized.withColumn("_place", F.xxhash64("doc_id", F.lit("queue")))
    targets = source_targets(sized.groupBy("_source").agg(F.sum("size").alias("source_size")), weights, max_repeats)
    named = F.coalesce(F.concat(F.lit("s"), F.col("_source")), F.lit(""))
    sized, targets = sized.withColumn("_queue", named), targets.withColumn("_queue", named).drop("_source")

    place_range = F.shiftright("_place", 52)  # 4096 ranges
    queued = running_total(sized, ["_queue"], ["_place", "doc_id"], place_range, "size", "_queued").join(targets, "_queue")
    turns = (queued.withColumn("_turn", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))))
             .withColumn("_finish", (F.col("_turn") * F.col("source_size") + F.col("_queued")) / F.col("weight")))
    end = targets.agg(F.max(F.col("source_size") * max_repeats / F.col("weight")).alias("_last"),
                      F.sum("source_size").alias("_budget"))
    turns = turns.crossJoin(F.broadcast(end))  # one row: the latest finish time and the budget
    finish_range = F.when(F.col("_last") > 0, F.floor(F.col("_finish") / F.col("_last") * RANGES)).otherwise(F.lit(0))
    served = running_total(turns, [], ["_finish", "_place", "doc_id", "_turn"], finish_range, "size", "_served")
    taken = F.sum((F.col("_served") <= F.col("_budget")).cast("long"))
    return (served.groupBy("doc_id", "_source", "_queue", "_place", "_queued_at", "size", "source_size", "target")
            .agg(taken.alias("repeats"))
            .withColumn("repeats", F.when(F.col("size") == 0, F.lit(1)).otherwise(F.col("repeats")))
            .select("doc_id", F.col("_source").alias("source"), "size", "source_size", "target", "repeats",
                    (F.col("size") * F.col("repeats")).alias("taken")))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """The mix of all documents: size, source size, target and words taken for each."""
    mixed = mix_sources(read_documents(spark, source_dir))
    return mixed.select("doc_id", "size", "source_size", F.col("target").cast("double"), "taken", "repeats")
