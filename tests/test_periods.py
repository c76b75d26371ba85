"""Bounds as text and numbers, in any format and session time zone."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from spark_validity.functions.periods import from_ordinal, parse_bound, render_bound, to_ordinal
from spark_validity.operators.ordering import with_row_position
from spark_validity.operators.validation import bind_columns, shift_boundary
from spark_validity.plans import tariff

from helpers import duck_rows


@pytest.fixture(params=["UTC", "Europe/Berlin"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize(
    "fmt, text",
    [
        ("%Y-%m-%d %H:%M:%S", "2024-03-31 02:30:00"),  # an hour that clocks in Berlin skip
        ("%Y-%m-%dT%H:%M:%S", "2024-03-31T02:30:00"),
        ("%d/%m/%y", "29/02/24"),
        ("%d/%m/%y", "01/01/69"),
        ("%d-%b-%Y", "05-Mar-2021"),
        ("%B %d, %Y", "December 31, 9999"),
        ("%Y%j", "2024366"),
        ("%m/%d/%Y %I:%M %p", "07/04/2020 12:05 AM"),
        ("%m/%d/%Y %I:%M %p", "07/04/2020 12:05 PM"),
        ("%Y-%m-%d %H:%M:%S.%f", "2020-01-02 03:04:05.060708"),
    ],
)
def test_parse_then_render(spark, zone, fmt, text):
    parsed = spark.createDataFrame([(text,)], "s string").select(parse_bound("s", fmt).alias("p"))
    kind = parsed.schema["p"].dataType
    shown = parsed.select(
        render_bound("p", fmt).alias("same"), render_bound(from_ordinal(to_ordinal("p", kind), kind), fmt).alias("by_number")
    )
    assert tuple(shown.first()) == (text, text)
    assert parsed.select(F.col("p").cast("string").substr(1, 10)).first()[0] == dt.datetime.strptime(text, fmt).date().isoformat()


@pytest.mark.parametrize("fmt, text", [("%Y%j", "2023366"), ("%d-%b-%Y", "31-Feb-2021"), ("%I %p", "13 PM"), ("%d/%m/%y", "1/1/2024")])
def test_no_such_date(spark, fmt, text):
    assert spark.createDataFrame([(text,)], "s string").select(parse_bound("s", fmt)).first()[0] is None


def test_bind_columns(spark):
    df = spark.createDataFrame([(1, "x", 2, 3)], "a int, note string, f int, t int")
    assert bind_columns(df, "a", "f", "t").columns == ["key", "valid_from", "valid_to", "note"]
    with pytest.raises(ValueError, match="until"):
        bind_columns(df, "a", "f", "until")


def test_shift_boundary_reaches_the_year_10000(spark):
    df = spark.sql("select timestamp_ntz'9999-12-31 23:59:59' as e")
    after = shift_boundary(df, "e", dt.timedelta(seconds=1), "after")
    assert after.select(render_bound("after", "%Y-%m-%d %H:%M:%S")).first()[0] == "10000-01-01 00:00:00"
    assert shift_boundary(after, "after", dt.timedelta(seconds=1), "back", -1).filter("back = e").count() == 1


def test_version_count_quantiles(spark, data_root):
    folder = f"{data_root}/sf0.001"
    found = tariff.version_count_quantiles(spark, folder).first()
    ((exact, _),) = duck_rows(folder, "tariff_version_counts").items()
    assert (found.keys, found.max_versions) == exact
    sizes = sorted(r["count"] for r in tariff.export(spark, folder).groupBy("tariff_code").count().collect())
    for value, share in ((found.p50, 0.5), (found.p90, 0.9), (found.p99, 0.99)):
        below, upto = sum(s < value for s in sizes), sum(s <= value for s in sizes)
        assert below - 1 <= share * len(sizes) <= upto + 1


def test_positions_of_a_table_with_columns_outside_the_order(spark):
    rows = spark.range(60_000, numPartitions=7).select((F.col("id") % 900).alias("k"), F.xxhash64("id").alias("other"), "id")
    placed = with_row_position(rows, ["k"]).select("id", "row_pos")
    assert placed.agg(F.count("*"), F.countDistinct("id"), F.countDistinct("row_pos"), F.min("row_pos"), F.max("row_pos")).first() == (
        60_000, 60_000, 60_000, 1, 60_000,
    )
