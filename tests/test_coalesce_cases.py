"""Coalescing on the two script fixtures, the edge cases and its laws."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from spark_validity.operators import coalesce as co
from spark_validity.spec import HistorySpec

SPEC = HistorySpec(keys=("id",), valid_from="f", valid_to="t", payload=("data",))


def d(m, day):
    return date(2015, m, day)


def bounds_rows(groups):
    rows = []
    for key, data, bounds in groups:
        for a, b in zip(bounds, bounds[1:]):
            rows.append((key, data, d(*a), d(*b)))
    return rows


NON_NULL = [
    (1, "a", [(1, 1), (1, 5), (1, 10), (1, 14)]),
    (1, "b", [(1, 14), (1, 15)]),
    (1, "a", [(1, 15), (1, 20), (1, 25), (1, 30), (2, 4)]),
    (2, "c", [(1, 1), (1, 5), (1, 10)]),
]
NULLABLE = [
    (1, None, [(1, 1), (1, 5), (1, 10)]),
    (1, date(2000, 1, 1), [(1, 10), (1, 14)]),
    (1, date(2000, 1, 3), [(1, 14), (1, 15)]),
    (1, date(2000, 1, 1), [(1, 15), (1, 20), (1, 22), (1, 25), (1, 30)]),
    (1, None, [(1, 30), (2, 4)]),
    (2, date(2000, 1, 5), [(1, 1), (1, 5), (1, 10)]),
]


def frame(spark, rows, data_type="string"):
    return spark.createDataFrame(rows, f"id int, data {data_type}, f date, t date")


def result(df):
    return sorted(((r.id, r.data, r.f, r.t) for r in df.collect()), key=lambda x: (x[0], x[2], str(x[1])))


def test_non_null_fixture(spark):
    out = result(co.coalesce_intervals(frame(spark, bounds_rows(NON_NULL)), SPEC, rows_per_bucket=1))
    assert out == [
        (1, "a", d(1, 1), d(1, 14)),
        (1, "b", d(1, 14), d(1, 15)),
        (1, "a", d(1, 15), d(2, 4)),
        (2, "c", d(1, 1), d(1, 10)),
    ]


def test_nullable_fixture(spark):
    out = result(co.coalesce_intervals(frame(spark, bounds_rows(NULLABLE), "date"), SPEC))
    assert out == [
        (1, None, d(1, 1), d(1, 10)),
        (1, date(2000, 1, 1), d(1, 10), d(1, 14)),
        (1, date(2000, 1, 3), d(1, 14), d(1, 15)),
        (1, date(2000, 1, 1), d(1, 15), d(1, 30)),
        (1, None, d(1, 30), d(2, 4)),
        (2, date(2000, 1, 5), d(1, 1), d(1, 10)),
    ]


def test_null_safe_script_matches_on_clean_input(spark):
    h = frame(spark, bounds_rows(NULLABLE), "date")
    assert result(co.null_safe_script(h, SPEC)) == result(co.coalesce_intervals(h, SPEC))


@pytest.mark.parametrize(
    "rows,expected",
    [
        ([(1, 5), (10, 15)], [(1, 5), (10, 15)]),  # a real gap is never bridged
        ([(1, 5), (5, 5), (5, 9)], [(1, 9)]),  # a zero-length row joins its neighbours
        ([(1, 5), (1, 5)], [(1, 5), (1, 5)]),  # identical rows stay separate runs
        ([(1, 5), (3, 8)], [(1, 5), (3, 8)]),  # overlaps never merge
        ([(7, 7)], [(7, 7)]),  # an isolated zero-length row is kept
    ],
)
def test_edge_cases(spark, rows, expected):
    h = spark.createDataFrame([(1, "a", d(1, a), d(1, b)) for a, b in rows], "id int, data string, f date, t date")
    out = sorted((r.f.day, r.t.day) for r in co.coalesce_intervals(h, SPEC, rows_per_bucket=1).collect())
    assert out == sorted(expected)


def test_window_script_bridges_gaps(spark):
    h = spark.createDataFrame([(1, "a", d(1, 1), d(1, 5)), (1, "a", d(1, 10), d(1, 15))], "id int, data string, f date, t date")
    assert [(r.f.day, r.t.day) for r in co.window_script(h, SPEC).collect()] == [(1, 15)]


def test_idempotent_and_order_free(spark):
    h = frame(spark, bounds_rows(NULLABLE), "date")
    once = co.coalesce_intervals(h, SPEC)
    twice = co.coalesce_intervals(once.select("id", "data", "f", "t"), SPEC)
    assert result(once) == result(twice)
    shuffled = h.orderBy(F.rand(7)).repartition(5)
    assert result(co.coalesce_intervals(shuffled, SPEC, rows_per_bucket=2)) == result(once)
