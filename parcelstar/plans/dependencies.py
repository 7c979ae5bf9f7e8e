"""Which columns determine others, and the records that break such a rule.

Sets of columns are tried from small to large. A set is left out once a smaller one within it
already determines the column, or groups no two records: no larger set can then do better.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations
from math import prod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelstar.operators import latest_per_key
from parcelstar.session import checkpoint_root
from parcelstar.sources.tables import SOURCE_ORDER, property_records
from parcelstar.sources.warehouse import Warehouse

PLACE_COLUMNS = ["city", "county", "propertyType", "state", "subdivision", "zipCode", "zoning"]
MAX_SHARE = 0.05

Rule = tuple[tuple[str, ...], str]


def _applied(rows: DataFrame, rules: list[Rule], *carry: str) -> DataFrame:
    """Each row once for every rule whose columns it has: the rule's number, the determinant's ``values``
    and the dependent ``value``."""
    def columns(names: tuple[str, ...]) -> Column:
        return F.array(*[F.col(c) for c in names])

    uses = F.array(*[F.struct(F.lit(i).alias("rule"), columns(left).alias("values"), F.col(right).alias("value"))
                     for i, (left, right) in enumerate(rules)])
    whole = F.filter(uses, lambda u: u["value"].isNotNull() & F.forall(u["values"], lambda v: v.isNotNull()))
    return rows.select(*carry, F.inline(whole))


def _usual_values(applied: DataFrame, *by: str) -> DataFrame:
    """Per rule and determinant values found in two rows or more: the rows, and the most frequent dependent
    value, of equally frequent ones the smallest. ``by`` are columns that the determinant values settle."""
    counts = applied.groupBy(*by, "rule", "values", "value").agg(F.sum("n").alias("n"))
    return counts.groupBy(*by, "rule", "values").agg(
        F.sum("n").alias("rows"), F.max("n").alias("usual_rows"),
        F.min(F.struct(-F.col("n"), "value")).getField("value").alias("usual")).where("rows > 1")


def _shares(distinct: DataFrame, columns: list[str]) -> Callable[[Rule], str | None]:
    """Which column's values should bring the rows of a rule together.

    Rows that share one column of the determinant serve all rules with that column at once, so that they
    are moved once and not for each rule. A rule with few combinations of values has none: its counts are
    small before anything is moved."""
    size = distinct.agg(F.count(F.lit(1)).alias("rows"), *[F.count_distinct(c).alias(c) for c in columns]).first()
    tasks = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def share(rule: Rule) -> str | None:
        left, right = rule
        few = prod(size[c] for c in (*left, right)) * tasks <= size["rows"]
        return None if few else max(left, key=lambda c: (size[c], c))
    return share


def _judged(distinct: DataFrame, rules: list[Rule], share: Callable[[Rule], str | None]) -> dict[Rule, tuple[int, int]]:
    """Rules that have rows to judge → their number, and the fewest to leave out."""
    tasks = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    results = {}
    for column in sorted({share(rule) for rule in rules}, key=str):
        some = [rule for rule in rules if share(rule) == column]
        used = sorted({c for left, right in some for c in (*left, right)})
        if column is None:
            usual = _usual_values(_applied(distinct, some, "n"))
        else:
            together = distinct.where(F.col(column).isNotNull()).select("n", *used).repartition(tasks, column)
            usual = _usual_values(_applied(together, some, "n", column), column)
        counts = usual.groupBy("rule").agg(F.sum("rows").alias("rows"), F.sum(F.col("rows") - F.col("usual_rows")).alias("broken"))
        results |= {some[r.rule]: (r.rows, r.broken) for r in counts.collect()}  # a row for each rule
    return results


def find_rules(rows: DataFrame, columns: list[str], max_share: float = MAX_SHARE) -> dict[Rule, tuple[int, int]]:
    """The smallest determinants of each column → rows judged, and the fewest rows to leave out so that the
    rule has no exception. A rule holds with exceptions up to ``max_share`` of its rows.

    Rows with a null in a rule's columns don't count for it, nor do determinant values found once.
    """
    checkpoint_root(rows.sparkSession)
    distinct = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    share = _shares(distinct, columns)
    found: dict[Rule, tuple[int, int]] = {}
    settled: list[Rule] = []
    for size in range(1, len(columns)):
        rules = [(left, right) for left in combinations(sorted(columns), size) for right in columns
                 if right not in left and not any(r == right and set(l) <= set(left) for l, r in settled)]
        if not rules:
            break
        results = _judged(distinct, rules, share)
        holding = {rule: (n, broken) for rule, (n, broken) in results.items() if broken <= max_share * n}
        found |= holding
        settled += [rule for rule in rules if rule in holding or rule not in results]
    return found


def rule_breakers(rows: DataFrame, rules: list[Rule]) -> DataFrame:
    """``rows(id, …)`` that break one of ``rules``, with their value and the one usual there."""
    applied = _applied(rows, rules, "id")
    usual = _usual_values(applied.withColumn("n", F.lit(1))).where("usual_rows < rows").select("rule", "values", "usual")
    names = F.array(*[F.struct(F.lit(",".join(left)).alias("determinant"), F.lit(right).alias("dependent")) for left, right in rules])
    return (applied.join(usual, ["rule", "values"]).where("value <> usual").withColumn("r", F.get(names, "rule"))
            .select("r.determinant", "r.dependent", "id", "value", "usual"))


def column_dependencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which place columns of the current properties determine others, such as ZIP code and city.

    The ids that break a rule are published as table ``rule_breakers``, to repair addresses.
    """
    rows = latest_per_key(property_records(spark, tables_dir).select("id", *SOURCE_ORDER, *PLACE_COLUMNS), "id", SOURCE_ORDER)
    checkpoint_root(spark)
    rows = rows.select("id", *PLACE_COLUMNS).checkpoint()
    found = find_rules(rows, PLACE_COLUMNS)
    if found:
        Warehouse.default(spark, "dependencies").publish({"rule_breakers": rule_breakers(rows, list(found))}, "column_dependencies")
    return spark.createDataFrame([(",".join(left), right, *counts) for (left, right), counts in found.items()],
                                 "determinant string, dependent string, judged_rows bigint, violations bigint")
