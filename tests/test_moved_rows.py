"""Histories are moved and stored lean: each value once, and only rows that matter."""

import datetime as dt
from datetime import timedelta

from pyspark.sql import functions as F

from spark_validity.operators import coalesce as co
from spark_validity.operators import repair as rp
from spark_validity.operators import sequence as sq
from spark_validity.operators.snapshots import advance_runs
from spark_validity.spec import HistorySpec

SPEC = HistorySpec(keys=["k"], valid_from="a", valid_to="b", offset=timedelta(days=1), order_by=["n"])


def history(spark, rows):
    day = dt.date(2024, 1, 1)
    return spark.createDataFrame([(k, n, p, day + timedelta(a), day + timedelta(b)) for k, n, p, a, b in rows], "k string, n int, p string, a date, b date")


def stored(monkeypatch, module):
    """Collects the tables that the functions of ``module`` store."""
    tables, keep = [], module.materialize
    monkeypatch.setattr(module, "materialize", lambda df: tables.append(keep(df)) or tables[-1])
    return tables


def plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_repair_stores_each_value_once(spark, monkeypatch):
    tables = stored(monkeypatch, rp)
    fixed = rp.resolve_conflicts(history(spark, [("x", 1, "p", 0, 9), ("x", 2, "q", 3, 4), ("y", 3, "p", 0, 1)]), SPEC)
    assert {(r.k, r.n, r.p, r.a.day, r.b.day) for r in fixed.collect()} == {("x", 1, "p", 1, 3), ("x", 1, "p", 6, 10), ("x", 2, "q", 4, 5), ("y", 3, "p", 1, 2)}
    assert not [c for t in tables for c in t.columns if c in ("k", "n", "a", "b")]


def test_many_long_rows_do_not_multiply_the_short_ones_inside(spark, monkeypatch):
    monkeypatch.setattr(rp, "ROWS_PER_BLOCK", 16, raising=False)
    tables = stored(monkeypatch, rp)
    days = [i for i in range(400) if i != 250]
    rows = [("x", i, "short", i, i) for i in days] + [("x", 1000 + i, "long", 0, 200 + 9 * i) for i in range(20)]
    fixed = rp.resolve_conflicts(history(spark, rows), SPEC).collect()
    start = dt.date(2024, 1, 1)
    # the shortest row that spans the day without a short row keeps it
    assert sorted((r.n, (r.a - start).days, (r.b - start).days) for r in fixed) == [*[(i, i, i) for i in days], (1006, 250, 250)]
    assert max(t.count() for t in tables) < 3 * len(rows)


def test_nested_long_rows_leave_what_is_inside_to_each_other(spark, monkeypatch):
    monkeypatch.setattr(rp, "ROWS_PER_BLOCK", 4)
    tables = stored(monkeypatch, rp)
    days = [i for i in range(400) if i % 50]
    rows = [("x", i, "short", i, i) for i in days] + [("x", 1000 + i, "long", 0, 100 + 3 * i) for i in range(100)]
    fixed = rp.resolve_conflicts(history(spark, rows), SPEC).collect()
    start = dt.date(2024, 1, 1)
    # a day without a short row stays with the shortest long row that spans it
    free = [(1000 + max(0, -(-(day - 100) // 3)), day, day) for day in range(0, 400, 50) if day <= 397]
    assert sorted((r.n, (r.a - start).days, (r.b - start).days) for r in fixed) == sorted([(i, i, i) for i in days] + free)
    assert max(t.count() for t in tables) < 4 * len(rows)


def test_merging_has_more_tasks_the_more_rows_there_are(spark, monkeypatch):
    monkeypatch.setattr(sq, "ROWS_PER_TASK", 2)
    spec = HistorySpec(keys=["k"], valid_from="a", valid_to="b", offset=timedelta(days=1), payload=["p"], order_by=["n"])
    merged = co.coalesce_runs(history(spark, [(str(i % 50), i, "p", i // 50, i // 50) for i in range(200)]), spec, first_of=["n"])
    assert {(r.k, r.n, r.a.day, r.b.day) for r in merged.collect()} == {(str(i), i, 1, 4) for i in range(50)}
    assert "RepartitionByExpression" in plan(merged) and ", 100" in plan(merged)


def test_only_larger_groups_are_cut(spark):
    rows = history(spark, [("x", i, "p", i, i) for i in range(9)] + [("y", 1, "p", 0, 0)]).select(F.struct("k").alias("_g"), "n")
    out = sq.by_group_size(rows, lambda some, most: some.withColumn("most", F.lit(most).cast("int")), 4)
    assert {(r.k, r.most, r.n) for r in out.groupBy("_g.k", "most").agg(F.count("*").alias("n")).collect()} == {("x", 4, 9), ("y", None, 1)}


def test_overlaps_are_looked_for_among_rows_that_share_time(spark, monkeypatch):
    tables = stored(monkeypatch, rp)
    rows = rp.ordinal_rows(history(spark, [("x", i, "p", 10 * i, 10 * i + 5) for i in range(5)] + [("y", 8, "p", 0, 5), ("y", 9, "p", 3, 8)]), SPEC)
    assert [(r._t.n, r.c_t.n) for r in rp.overlapping_pairs(rows).collect()] == [(8, 9)]
    assert tables[-1].count() == 2


def test_ends_of_runs_are_linked_once(spark):
    spec = HistorySpec(keys=["k"], valid_from="a", valid_to="b", payload=["p"])
    linked = co.linked_versions(history(spark, [("x", 1, "p", 0, 2), ("x", 1, "p", 2, 4), ("x", 1, "p", 4, 6)]).drop("n"), spec)
    merged = co.pair_run_ends(co.drop_interior(linked), spec)
    assert [(r.a.day, r.b.day) for r in merged.collect()] == [(1, 7)]
    assert plan(merged).count("Join") == 1


def test_a_batch_is_joined_once_with_the_latest_runs(spark):
    latest = history(spark, [("x", 1, "p", 0, 2), ("y", 1, "p", 0, 2)]).select("k", "p", F.col("a").alias("valid_from"), F.col("b").alias("valid_to"))
    batch = history(spark, [("x", 1, "q", 3, 3), ("y", 1, "p", 3, 3)]).select("k", "p", F.col("a").alias("snapshot_date"))
    runs, closed = advance_runs(latest, batch, ["k"], ["p"])
    assert {(r.k, r.p, r.valid_from.day, r.valid_to.day) for r in runs.collect()} == {("x", "q", 4, 4), ("y", "p", 1, 4)}
    assert [(r.k, r.p) for r in closed.collect()] == [("x", "p")]
    assert "Join" not in plan(runs) + plan(closed)
