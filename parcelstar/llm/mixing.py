"""Mixing sources to target sizes by entropy balancing.

How often should each document appear so that every source fills its share, while the mix stays as
close to the corpus as it can? Rates that keep the most entropy under those constraints are
tilted exponentially: a document's odds grow with its source's multiplier times its words. The
multipliers minimise a convex function, the dual of the problem, and Newton's method finds them.
Each iteration sums expected words and their slope over the documents, grouped by source and size,
since documents of one size share a rate.

Rates become whole copies by carrying the fraction from document to document, in the order of
their sizes, so what one rounds up the next, of about its size, rounds down. What a source is then
short of or has too much, less than its largest document, its smallest documents make up for.
Running sums are taken over range partitions and joined by a small table, so a source may
hold any share of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelstar.llm.tables import read, save

MAX_COPIES = 2
SHARE = 1.5  # size of the mix over that of the corpus
WEIGHTS = (5, 2, 1)
_WORD = r"[^\x20\x09-\x0D]+"
_PRECISION = 1e-6
_UNIT = 1 << 20  # rates are summed as whole numbers of this part, so reruns agree


def source_targets(sizes: DataFrame, share: float = SHARE, copies: int = MAX_COPIES) -> DataFrame:
    """``sizes(key, source, source_size)`` → the same with ``target``.

    Sources by code point, null last, weigh 5, 2, 1, repeating, and share ``share`` times the whole. A
    target stops at ``copies`` times its source; the excess goes to the others by weight.

    A source is full if it would be so at the level where its own limit is just reached. So sources
    are taken in the order of limit over weight, and running sums give the level of the rest.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.row_number().over(by_name) - 1) % len(WEIGHTS) + 1)
    by_need = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").isNull(), F.col("source").cast("binary"))
    before, rest = by_need.rowsBetween(Window.unboundedPreceding, -1), by_need.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) * share - F.coalesce(F.sum("source_size").over(before), F.lit(0)) * copies)
             / F.sum("weight").over(rest))
    ranked = sizes.withColumn("weight", weight).withColumn("level", level)
    # The level of the first source that stays below its limit holds for all after it.
    open_level = F.min(F.when(F.col("level") * F.col("weight") <= F.col("source_size") * copies, F.struct(
        F.col("source_size") / F.col("weight"), F.col("level").alias("at")))).over(everything)["at"]
    return (ranked.withColumn("open", open_level).select(
        "key", "source", "source_size",
        F.least(F.col("source_size") * float(copies), F.coalesce(F.col("open") * F.col("weight"), F.lit(float("inf")))).alias("target")))


def multipliers(cells: DataFrame, targets: DataFrame, copies: int) -> DataFrame:
    """``cells(key, size, n)`` and ``targets(key, source_size, target)`` → ``targets`` with
    ``multiplier`` and ``mean``, the source's mean document size.

    The multiplier is infinite where every document has to appear ``copies`` times.
    """
    means = cells.where("size > 0").groupBy("key").agg((F.sum(F.col("size") * F.col("n")) / F.sum("n")).alias("mean"))
    infinity = F.lit(float("inf"))
    state = save(targets.join(means, "key").select(
        "key", "source_size", "target", "mean", F.when(F.col("target") >= F.col("source_size") * copies, infinity)
        .otherwise(0.0).alias("multiplier"), (-infinity).alias("low"), infinity.alias("high")), "multipliers")
    words = F.col("size") * F.col("n")
    rate = _rate(copies)
    while True:
        sums = cells.join(state, "key").where("size > 0 and multiplier < high").groupBy("key").agg(
            F.sum(words * rate).alias("expected"),
            F.sum(words * rate * (1 - rate / copies) * F.col("size") / F.col("mean")).alias("slope"))
        gap, at = F.col("target") - F.col("expected"), F.col("multiplier")
        low, high = F.when(gap > 0, at).otherwise(F.col("low")), F.when(gap < 0, at).otherwise(F.col("high"))
        newton = at + F.try_divide(gap, F.col("slope"))
        inside = (newton > F.col("new_low")) & (newton < F.col("new_high"))
        # A step beyond the bounds found so far gives way to their middle, or to doubling while one is open.
        middle = F.when((F.col("new_low") > -infinity) & (F.col("new_high") < infinity), (F.col("new_low") + F.col("new_high")) / 2) \
            .otherwise(at * 2 + F.signum(gap))
        state = save(state.join(sums, "key", "left").withColumn("new_low", low).withColumn("new_high", high).select(
            "key", "source_size", "target", "mean",
            F.when(F.abs(gap) > F.col("target") * _PRECISION, F.when(inside, newton).otherwise(middle)).otherwise(at).alias("multiplier"),
            F.when(gap.isNull(), F.col("low")).otherwise(F.col("new_low")).alias("low"),
            F.when(gap.isNull(), F.col("high")).otherwise(F.col("new_high")).alias("high"),
            F.coalesce(F.abs(gap) > F.col("target") * _PRECISION, F.lit(False)).alias("moved")), "multipliers")
        if state.where("moved").isEmpty():
            return state.select("key", "source_size", "target", "mean", "multiplier")


def _rate(copies: int) -> F.Column:
    """Copies expected of a document: 1 for a multiplier of 0, between 0 and ``copies`` always."""
    tilt = F.least(F.greatest(F.col("multiplier") * F.col("size") / F.col("mean"), F.lit(-500.0)), F.lit(500.0))
    return F.when(F.col("multiplier") == float("inf"), F.lit(float(copies))).otherwise(copies / (1 + (copies - 1) * F.exp(-tilt)))


def running_sums(rows: DataFrame, value: str, order: list[F.Column]) -> DataFrame:
    """``rows`` with ``upto``: the sum of ``value`` within the row's ``key``, up to the row in ``order``."""
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = save(rows.repartitionByRange(n, "key", *order).withColumn("part", F.spark_partition_id()), "ranges")
    before = (placed.groupBy("key", "part").agg(F.sum(value).alias("sum"))
              .select("key", "part", F.coalesce(F.sum("sum").over(
                  Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before")))
    here = Window.partitionBy("part", "key").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (placed.withColumn("here", F.sum(value).over(here)).join(before, ["key", "part"])
            .withColumn("upto", F.col("before") + F.col("here")).drop("before", "here", "part"))


def mix(docs: DataFrame, copies: int = MAX_COPIES, share: float = SHARE) -> DataFrame:
    """``docs(doc_id, text, source)`` → ``doc_id``, ``size``, ``source_size``, ``target``,
    ``copies`` and ``taken`` (words that the mix takes, repeats counted), one row per input row.

    A document without words, or with a null text, has size 0 and one copy. Documents without a
    source form a source of their own.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    sized = save(docs.select("doc_id", "source", key.alias("key"), F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0))
                             .cast("bigint").alias("size")), "sizes")
    cells = save(sized.groupBy("key", "source", "size").agg(F.count("*").alias("n")), "size-counts")
    sources = cells.groupBy("key", "source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = save(source_targets(sources, share, copies), "targets")
    solved = multipliers(cells, targets, copies)

    shuffled = F.xxhash64("doc_id")
    rated = (sized.where("size > 0").join(solved, "key")
             .select("doc_id", "key", "size", "source_size", "target", F.round(_rate(copies) * _UNIT).cast("bigint").alias("parts"),
                     shuffled.alias("draw")))
    upto = running_sums(rated, "parts", [F.col("size").desc(), F.col("draw"), F.col("doc_id")])
    whole = lambda parts: F.floor((parts + _UNIT // 2) / _UNIT)
    rounded = save(upto.withColumn("copies", whole(F.col("upto")) - whole(F.col("upto") - F.col("parts"))).drop("upto", "parts"), "copies")

    gaps = rounded.groupBy("key").agg((F.max("target") - F.sum(F.col("size") * F.col("copies"))).alias("gap"))
    turned = (F.when(F.col("gap") > 0, F.col("copies") < copies).otherwise(F.col("copies") > 0)) & (F.col("size") <= F.abs("gap"))
    both = rounded.join(gaps, "key").withColumn("part_of_gap", F.when(turned, F.col("size")).otherwise(0))
    settled = running_sums(both, "part_of_gap", [F.col("size"), F.col("draw"), F.col("doc_id")]).withColumn(
        "copies", F.col("copies") + F.when((F.col("part_of_gap") > 0) & (F.col("upto") <= F.abs("gap")), F.signum("gap")).otherwise(0))
    empty = sized.where("size = 0").join(targets.drop("source"), "key").withColumn("copies", F.lit(1))
    columns = ["doc_id", "size", "source_size", "target", F.col("copies").cast("int").alias("copies"),
               (F.col("size") * F.col("copies")).cast("bigint").alias("taken")]
    return settled.select(*columns).union(empty.select(*columns))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each of ``documents`` enters a mix half as large again as the corpus."""
    return mix(read(spark, tables_dir, "documents"))
