"""Large keys are cut into ranges: same results as plain windows, and no range far above the others."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from spark_validity.operators import repair as rp
from spark_validity.operators import sequence as sq
from spark_validity.spec import HistorySpec

DAY = timedelta(days=1)
SPEC = HistorySpec(keys=("k",), valid_from="f", valid_to="t", offset=DAY, order_by=("i",))


@pytest.fixture
def without_broadcasts(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield spark
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_half_of_all_rows_in_one_key_are_spread_evenly(without_broadcasts):
    # most of the large key's rows lie in one short burst
    rows = without_broadcasts.range(40_000).select(
        F.struct(F.when(F.col("id") % 2 == 0, -1).otherwise(F.col("id")).alias("k")).alias(sq.G),
        F.when(F.col("id") % 20 == 0, F.col("id") * 1_000_000).otherwise(F.col("id")).alias("at"),
    )
    cut = sq.with_buckets(rows, ["at"], rows_per_bucket=1000)
    sizes = sorted(r["count"] for r in cut.where(F.col(sq.B).isNotNull()).groupBy(sq.G, sq.B).count().collect())
    assert sum(sizes) == 20_000 and 15 <= len(sizes) <= 26
    assert sizes[-1] < 2 * sizes[len(sizes) // 2]


@pytest.mark.parametrize("rows_per_bucket", [3, 1000])
def test_neighbours_positions_and_running_maximum(spark, rows_per_bucket):
    rand = random.Random(1)
    values = {k: [rand.randrange(50) for _ in range(n)] for k, n in (("large", 40), ("small", 3), ("one", 1))}
    rows = [(k, i, v) for k, vs in values.items() for i, v in enumerate(vs)]
    df = spark.createDataFrame(rows, "k string, i long, v long").withColumn(sq.G, F.struct("k"))
    df = sq.with_neighbors(sq.with_buckets(df, ["i"], rows_per_bucket), ["i"], prev=["v"], nxt=["v"], position="at", size="n")
    df = sq.with_running_max(df, ["i"], "v", "most", inclusive=False)
    for r in df.collect():
        vs, i = values[r["k"]], r["i"]
        assert (r["at"], r["n"], r["most"]) == (i + 1, len(vs), max(vs[:i], default=None))
        assert (r["prev_v"], r["_has_prev"]) == ((vs[i - 1], True) if i else (None, False))
        assert (r["next_v"], r["_has_next"]) == ((vs[i + 1], True) if i + 1 < len(vs) else (None, False))


def plain_repair(rows):
    """Every row's days without those of the rows inside it."""
    kept = []
    for k, i, f, t in rows:
        inside = [(g, u) for h, j, g, u in rows if h == k and f <= g and u <= t and g <= u and ((f, t) != (g, u) or i < j)]
        days = [d for d in range(f, t + 1) if not any(g <= d <= u for g, u in inside)]
        runs = [d for d in days if d - 1 not in days], [d for d in days if d + 1 not in days]
        kept += [(k, i, a, b) for a, b in zip(*runs)]
    return sorted(kept)


@pytest.mark.parametrize("rows_per_bucket", [7, 1000])
def test_repair_of_random_histories(spark, rows_per_bucket):
    rand = random.Random(9)
    rows = []
    for i in range(160):
        first = rand.randrange(60)
        rows.append(("ab"[i % 3 == 0], i, first, first + rand.choice([-1, 0, 2, 5, 20, 60 - first])))
    first = date(2020, 1, 1)
    h = spark.createDataFrame([(k, i, first + f * DAY, first + t * DAY) for k, i, f, t in rows], "k string, i long, f date, t date")
    found = rp.resolve_conflicts(h, SPEC, rows_per_bucket).collect()
    assert sorted((r["k"], r["i"], (r["f"] - first).days, (r["t"] - first).days) for r in found) == plain_repair(rows)


@pytest.mark.parametrize("closing", ["open", "nested"])
def test_deeply_nested_versions_need_no_lookup(spark, monkeypatch, closing):
    looked_up = []
    paired = rp._paired

    def counted(parents, children):
        pairs = paired(parents, children)
        looked_up.append(pairs.count())
        return pairs

    monkeypatch.setattr(rp, "_paired", counted)
    n = 20_000
    end = F.lit(3 * n) - (F.col("id") if closing == "nested" else 0)
    h = spark.range(n).select(F.lit("k").alias("k"), F.col("id").alias("i"), *[F.date_from_unix_date(c.cast("int")).alias(a) for c, a in ((F.col("id"), "f"), (end, "t"))])
    assert rp.resolve_conflicts(h, SPEC).count() == (2 * n - 1 if closing == "nested" else n)
    assert looked_up == [0]


def test_tasks_stay_small_as_rows_grow(spark, monkeypatch):
    monkeypatch.setattr(sq, "ROWS_PER_TASK", 500, raising=False)
    rows = spark.range(10_000).select(F.struct((F.col("id") % 1_000).alias("k")).alias(sq.G), "id")
    ranked = sq.by_group_size(rows, lambda some, most: sq.with_neighbors(some, ["id"], position="at"))
    most = ranked.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert most <= 1_000 and ranked.agg(F.max("at")).first()[0] == 10
