"""Stored tables and streams: all-or-nothing replacement, resumable batches and streams."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from spark_validity.operators import coalesce as co
from spark_validity.operators import snapshots as sn
from spark_validity.plans.jobs import apply_snapshot_batches, coalesce_table_replace, start_snapshot_store
from spark_validity.sources.tables import create_table, replace_table, table_location
from spark_validity.spec import HistorySpec
from spark_validity.streaming.keyed import current_result, file_stream, keyed_revisions

SPEC = HistorySpec(keys=("id",), valid_from="f", valid_to="t", payload=("data",))


def d(day):
    return dt.date(2024, 1, day)


def meters(spark, rows):
    return spark.createDataFrame(rows, "id int, data string, f date, t date")


def test_replace_is_all_or_nothing(spark, tmp_dir):
    name = "hist_" + os.path.basename(tmp_dir).replace("-", "_")
    rows = [(1, "a", d(1), d(5)), (1, "a", d(5), d(9)), (2, None, d(1), d(3)), (2, None, d(3), d(4))]
    create_table(spark, name, meters(spark, rows), f"{tmp_dir}/v0")
    before = table_location(spark, name)

    failing = spark.table(name).withColumn("f", F.when(F.col("id") == 2, F.raise_error(F.lit("stop"))).otherwise(F.col("f")))
    with pytest.raises(Exception):
        replace_table(spark, name, failing, staging_root=f"{tmp_dir}/staging")
    assert table_location(spark, name) == before
    assert spark.table(name).count() == 4

    out = coalesce_table_replace(spark, name, SPEC, f"{tmp_dir}/quarantine")
    got = sorted([(r.id, r.data, r.f.day, r.t.day) for r in out.collect()], key=str)
    assert got == sorted([(1, "a", 1, 9), (2, None, 1, 4)], key=str)
    again = coalesce_table_replace(spark, name, SPEC, f"{tmp_dir}/quarantine2")
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, out.collect()), key=str)


def test_snapshot_batches_resume_and_repeat(spark, tmp_dir):
    snaps = spark.createDataFrame(
        [(d(day), acct, state) for day, acct, state in [
            (1, 1, "a"), (1, 2, "x"), (2, 1, "a"), (2, 2, "y"), (3, 1, "b"), (4, 1, "a"), (4, 2, "y"), (5, 2, "x"),
        ]],
        "snapshot_date date, account_id int, status string",
    )
    start = sn.snapshot_history(snaps.where("snapshot_date < '2024-01-03'"), ["account_id"], payload=["status"])
    name = "acct_" + os.path.basename(tmp_dir).replace("-", "_")
    folder = f"{tmp_dir}/store"
    start_snapshot_store(spark, name, folder, start, ["account_id"], d(2))
    later = snaps.where("snapshot_date >= '2024-01-03'")
    batches = [(d(day), later.where(F.col("snapshot_date") == F.lit(d(day)))) for day in (3, 4, 5)]

    apply_snapshot_batches(spark, name, folder, batches[:1], ["account_id"], ["status"])  # stops after one batch
    out = apply_snapshot_batches(spark, name, folder, batches, ["account_id"], ["status"])  # resumes; batch 3 not reapplied
    expected = sn.snapshot_history(snaps, ["account_id"], payload=["status"])
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, expected.select(*out.columns).collect()))
    again = apply_snapshot_batches(spark, name, folder, batches, ["account_id"], ["status"])
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.collect()))
    assert spark.table(name).count() == 2  # runs that have ended are not in the table that is written anew


def test_a_batch_closes_opens_and_extends_runs(spark):
    schema = "account_id int, status string, valid_from date, valid_to date"
    latest = spark.createDataFrame([(1, "a", d(1), d(2)), (2, None, d(1), d(2)), (3, "c", d(1), d(2))], schema)
    batch = spark.createDataFrame([(d(4), 1, "b"), (d(4), 2, None), (d(4), 4, "n"), (d(4), 4, "n")], "snapshot_date date, account_id int, status string")
    expected = [(1, "b", d(4), d(4)), (2, None, d(1), d(4)), (3, "c", d(1), d(2)), (4, "n", d(4), d(4))]
    once, closed = sn.advance_runs(latest, batch, ["account_id"], ["status"])
    assert sorted(map(tuple, once.collect())) == expected
    assert [tuple(r) for r in closed.collect()] == [(1, "a", d(1), d(2))]
    twice, none = sn.advance_runs(once, batch, ["account_id"], ["status"])
    assert sorted(map(tuple, twice.collect())) == expected and none.count() == 0


def test_stream_resumes_from_its_checkpoint(spark, tmp_dir):
    rows = [(1, "a", d(1), d(3)), (1, "a", d(5), d(7)), (2, None, d(1), d(2)), (1, "a", d(3), d(5)), (2, None, d(2), d(6))]
    source = f"{tmp_dir}/arrivals"
    schema = meters(spark, rows[:1]).schema

    def arrive(i, part):
        meters(spark, part).coalesce(1).write.parquet(f"{source}/part-{i}")

    def compute(df):
        return co.coalesce_intervals(df, SPEC).select("id", "data", "f", "t")

    def run():
        q = keyed_revisions(file_stream(spark, f"{source}/part-*/*.parquet", schema), ["id"], compute,
                            f"{tmp_dir}/store", f"{tmp_dir}/checkpoint")
        q.awaitTermination()

    arrive(0, rows[:2])
    arrive(1, rows[2:3])
    run()
    first = sorted((r.id, r.f.day, r.t.day) for r in current_result(spark, f"{tmp_dir}/store", ["id"]).collect())
    assert first == [(1, 1, 3), (1, 5, 7), (2, 1, 2)]
    arrive(2, rows[3:])  # a late row joins two runs that were already emitted
    run()
    final = sorted((r.id, r.f.day, r.t.day) for r in current_result(spark, f"{tmp_dir}/store", ["id"]).collect())
    assert final == [(1, 1, 7), (2, 1, 6)]
    run()  # nothing new: the result stays
    assert sorted((r.id, r.f.day, r.t.day) for r in current_result(spark, f"{tmp_dir}/store", ["id"]).collect()) == final


def test_a_stream_deals_a_large_store_to_more_tasks(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr("spark_validity.streaming.keyed.ROWS_PER_TASK", 10, raising=False)
    rows = meters(spark, [(i, "a", d(1), d(3)) for i in range(200)])
    rows.write.parquet(f"{tmp_dir}/arrivals")
    seen = []

    def compute(df):
        seen.append(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return co.coalesce_intervals(df, SPEC).select("id", "data", "f", "t")

    before = spark.conf.get("spark.sql.shuffle.partitions")
    keyed_revisions(file_stream(spark, f"{tmp_dir}/arrivals", rows.schema, 100), ["id"], compute, f"{tmp_dir}/store", f"{tmp_dir}/checkpoint").awaitTermination()
    assert seen == ["20"] and spark.conf.get("spark.sql.shuffle.partitions") == before
    assert current_result(spark, f"{tmp_dir}/store", ["id"]).count() == 200


def test_a_large_result_is_read_by_more_tasks(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr("spark_validity.streaming.keyed.ROWS_PER_TASK", 10)
    rows = meters(spark, [(i, "a", d(1), d(3)) for i in range(200)])
    rows.write.parquet(f"{tmp_dir}/store/revisions/batch=0")
    rows.select("id").write.parquet(f"{tmp_dir}/store/touched/batch=0")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        result = current_result(spark, f"{tmp_dir}/store", ["id"])
        assert result.rdd.getNumPartitions() == 20 and result.count() == 200
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
