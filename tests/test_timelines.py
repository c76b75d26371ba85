"""One version at a time and price changes, against day-by-day enumeration of random histories."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from spark_validity.operators.repair import latest_start_wins
from spark_validity.spec import HistorySpec

START = date(2024, 1, 1)
SPEC = HistorySpec(keys=("k",), valid_from="f", valid_to="t", offset=timedelta(days=1), order_by=("n",))
SCHEMA = "k string, n int, v string, f date, t date"


def random_history(seed, rows=60, days=40):
    pick = random.Random(seed)
    out = []
    for n in range(rows):
        first = pick.randrange(days)
        last = first + pick.choice([0, 1, 3, 10, days])
        out.append((pick.choice(["a", "b", None]), n, pick.choice(["x", "y", None]), START + timedelta(first), START + timedelta(last)))
    return out


def state_by_day(rows):
    """The counting row of every key and covered day."""
    found = {}
    for k, n, v, f, t in sorted(rows, key=lambda r: (r[3], r[1])):
        for d in range((t - f).days + 1):
            found[k, f + timedelta(d)] = (n, v)
    return found


@pytest.mark.parametrize("seed,rows_per_bucket", [(1, 12), (2, 1_000_000)])
def test_the_latest_start_counts_every_day(spark, seed, rows_per_bucket):
    rows = random_history(seed)
    found = [tuple(r) for r in latest_start_wins(spark.createDataFrame(rows, SCHEMA), SPEC, rows_per_bucket).collect()]
    assert state_by_day(found) == state_by_day(rows)
    assert sum((t - f).days + 1 for *_, f, t in found) == len(state_by_day(rows)), "periods overlap"
    ends = {(k, n, t + timedelta(1)) for k, n, _, _, t in found}
    assert not [r for r in found if (r[0], r[1], r[3]) in ends], "a run is cut in two"


def test_open_versions_that_follow_each_other_need_no_lookup(spark):
    rows = spark.range(3000).select(F.lit("a").alias("k"), F.col("id").cast("int").alias("n"), F.lit("x").alias("v"), F.date_add(F.lit(START), F.col("id").cast("int")).alias("f"), F.lit(date(9999, 12, 31)).alias("t"))
    found = latest_start_wins(rows, SPEC)
    assert found.count() == 3000
    assert found.where("f = t").count() == 2999
