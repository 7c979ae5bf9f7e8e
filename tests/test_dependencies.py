"""Rules between columns against a full check of every set of columns."""

import random
from collections import Counter, defaultdict
from itertools import combinations

from parcelstar.plans import dependencies
from parcelstar.sources.warehouse import Warehouse


def _all_rules(rows, columns):
    """Judge all sets, then leave out those with a smaller one within."""
    holds = {}
    for size in range(1, len(columns)):
        for left in combinations(sorted(columns), size):
            for right in set(columns) - set(left):
                groups = defaultdict(Counter)
                for r in rows:
                    if all(r[c] is not None for c in (*left, right)):
                        groups[tuple(r[c] for c in left)][r[right]] += 1
                groups = [g for g in groups.values() if g.total() > 1]
                n, broken = sum(g.total() for g in groups), sum(g.total() - max(g.values()) for g in groups)
                if n and 20 * broken <= n:
                    holds[left, right] = (n, broken)
    return {(left, right): v for (left, right), v in holds.items()
            if not any(r == right and set(l) < set(left) for l, r in holds)}


def test_rules_equal_a_full_check(spark):
    rng = random.Random(3)
    columns = ["a", "b", "c", "d", "e"]
    rows = []
    for i in range(600):
        a, b = rng.randint(0, 12), rng.randint(0, 5)
        row = {"a": a, "b": b, "c": a % 4 if rng.random() > .02 else 9, "d": (a + b) % 7, "e": rng.randint(0, 400)}
        rows.append({"id": str(i)} | {k: None if rng.random() < .05 else str(v) for k, v in row.items()})
    df = spark.createDataFrame(rows, "id string, a string, b string, c string, d string, e string")
    want = _all_rules(rows, columns)
    assert dependencies.find_rules(df, columns) == want
    assert (("a",), "c") in want and (("a", "b"), "d") in want
    broken = Counter((r.determinant, r.dependent) for r in dependencies.rule_breakers(df, list(want)).collect())
    assert broken == {(",".join(left), right): v[1] for (left, right), v in want.items() if v[1]}
    assert dependencies.find_rules(df.limit(0), columns) == {}


def test_place_columns(spark, sf001):
    got = {(tuple(r.determinant.split(",")), r.dependent): (r.judged_rows, r.violations)
           for r in dependencies.column_dependencies(spark, sf001).collect()}
    latest = {}
    for r in sorted(spark.read.parquet(f"{sf001}/property_records.parquet").collect(), key=lambda r: (r.fetched_at, r.page_no, r.page_pos)):
        latest[r.id] = r
    assert got == _all_rules(list(latest.values()), dependencies.PLACE_COLUMNS) and got
    breakers = Warehouse.default(spark, "dependencies").read("rule_breakers")
    assert breakers.count() == sum(v for _, v in got.values())


def test_rules_are_judged_alike_however_rows_are_brought_together(spark):
    rows = [(f"z{i % 7}" if i % 5 else None, f"c{i % 3}", f"s{i % 2}" if i % 11 else None, 1 + i % 2) for i in range(60)]
    distinct = spark.createDataFrame(rows, "zip string, city string, state string, n long")
    rules = [(left, right) for left in [("zip",), ("city",), ("city", "zip")] for right in ("zip", "city", "state") if right not in left]
    by_rule = dependencies._judged(distinct, rules, lambda rule: None)
    assert len(by_rule) == len(rules)
    assert by_rule == dependencies._judged(distinct, rules, lambda rule: rule[0][0]) == dependencies._judged(distinct, rules, lambda rule: rule[0][-1])
