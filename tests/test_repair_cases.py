"""Repair on small hand-written histories: the golden pairs and the edge cases."""

from datetime import date, timedelta
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from spark_validity.operators import repair as rp
from spark_validity.plans.jobs import repair_history_file
from spark_validity.spec import HistorySpec

DAY = timedelta(days=1)

GOLDEN_IN = [
    ("1", "a", "2015-01-01", "2015-01-25"),
    ("1", "c", "2015-01-11", "2015-01-15"),
    ("1", "b", "2015-01-16", "2015-01-20"),
    ("2", "a", "2015-01-26", "2015-02-19"),
    ("2", "b", "2015-01-31", "2015-02-14"),
    ("2", "c", "2015-02-05", "2015-02-09"),
]
GOLDEN_OUT = [
    ("1", "a", "2015-01-01", "2015-01-10"),
    ("1", "c", "2015-01-11", "2015-01-15"),
    ("1", "b", "2015-01-16", "2015-01-20"),
    ("1", "a", "2015-01-21", "2015-01-25"),
    ("2", "a", "2015-01-26", "2015-01-30"),
    ("2", "b", "2015-01-31", "2015-02-04"),
    ("2", "c", "2015-02-05", "2015-02-09"),
    ("2", "b", "2015-02-10", "2015-02-14"),
    ("2", "a", "2015-02-15", "2015-02-19"),
]
SPEC = HistorySpec(keys=("ID",), valid_from="From", valid_to="To", offset=DAY)


def golden(spark, rows):
    df = spark.createDataFrame(rows, "ID string, Data string, From string, To string")
    return df.select("ID", "Data", F.to_date("From").alias("From"), F.to_date("To").alias("To"))


def as_text(df):
    return sorted((r.ID, r.Data, r.From.isoformat(), r.To.isoformat()) for r in df.collect())


@pytest.mark.parametrize("rows_per_bucket", [1, 2, 64])
def test_golden_pair(spark, rows_per_bucket):
    out = rp.resolve_conflicts(golden(spark, GOLDEN_IN), SPEC, rows_per_bucket=rows_per_bucket)
    assert as_text(out) == sorted(GOLDEN_OUT)


def test_golden_fix_counts(spark):
    fixes = {r.ID: r.fixes for r in rp.fixes_per_key(golden(spark, GOLDEN_IN), SPEC).collect()}
    assert fixes == {"1": 2, "2": 2}


def test_input_order_does_not_matter(spark):
    shuffled = golden(spark, list(reversed(GOLDEN_IN))).repartition(3)
    assert as_text(rp.resolve_conflicts(shuffled, SPEC)) == sorted(GOLDEN_OUT)


def one_key(spark, rows, offset=DAY):
    df = spark.createDataFrame(
        [("k", p, date(2015, 1, a), date(2015, 1, b), i) for i, (p, a, b) in enumerate(rows)],
        "k string, p string, f date, t date, seq int",
    )
    return df, HistorySpec(keys=("k",), valid_from="f", valid_to="t", offset=offset, order_by=("seq",))


def short(df):
    return sorted((r.p, r.f.day, r.t.day) for r in df.collect())


CASES = [
    ("same start, longer first", [("a", 1, 10), ("b", 1, 5)], DAY, [("b", 1, 5), ("a", 6, 10)]),
    ("inverted first", [("x", 10, 5), ("a", 11, 20)], DAY, [("a", 11, 20)]),
    ("offset 7 days", [("a", 1, 20), ("b", 3, 5)], 7 * DAY, [("b", 3, 5), ("a", 12, 20)]),
    ("shared end", [("a", 1, 10), ("b", 5, 10)], DAY, [("a", 1, 4), ("b", 5, 10)]),
    ("same start, shorter first", [("a", 1, 5), ("b", 1, 10)], DAY, [("a", 1, 5), ("b", 6, 10)]),
    ("equal periods", [("a", 1, 5), ("b", 1, 5)], DAY, [("b", 1, 5)]),
    ("partial overlap", [("a", 1, 10), ("b", 5, 15)], DAY, [("a", 1, 10), ("b", 5, 15)]),
    ("inverted last", [("a", 1, 3), ("x", 10, 5)], DAY, [("a", 1, 3)]),
    (
        "nested after a tie",
        [("a", 1, 30), ("c", 3, 4), ("b", 5, 20), ("d", 8, 10)],
        DAY,
        [("a", 1, 2), ("c", 3, 4), ("b", 5, 7), ("d", 8, 10), ("b", 11, 20), ("a", 21, 30)],
    ),
    (
        "hidden containment",
        [("a", 1, 10), ("b", 3, 15), ("c", 5, 7)],
        DAY,
        [("a", 1, 4), ("b", 3, 4), ("c", 5, 7), ("a", 8, 10), ("b", 8, 15)],
    ),
    (
        "overlapping children",
        [("a", 1, 20), ("b", 3, 8), ("c", 6, 12)],
        DAY,
        [("a", 1, 2), ("b", 3, 8), ("c", 6, 12), ("a", 13, 20)],
    ),
]


@pytest.mark.parametrize("name,rows,offset,expected", CASES, ids=[c[0] for c in CASES])
def test_edge_cases(spark, name, rows, offset, expected):
    df, spec = one_key(spark, rows, offset)
    assert short(rp.resolve_conflicts(df, spec, rows_per_bucket=1)) == sorted(expected)


def test_repair_keeps_covered_days_and_leaves_no_nesting(spark):
    df, spec = one_key(spark, [("a", 1, 30), ("c", 3, 4), ("b", 5, 20), ("d", 8, 10)])
    out = rp.resolve_conflicts(df, spec).collect()
    days_in = {d for r in df.collect() for d in range(r.f.day, r.t.day + 1)}
    days_out = {d for r in out for d in range(r.f.day, r.t.day + 1)}
    assert days_in == days_out
    periods = sorted((r.f.day, r.t.day) for r in out)
    for i, (f1, t1) in enumerate(periods):
        for f2, t2 in periods[i + 1 :]:
            assert t1 < f2, "repaired nested input must not overlap"


def _write(path, data: bytes):
    with open(path, "wb") as f:
        f.write(data)


def test_repair_file_ascii_and_unicode(spark, tmp_dir):
    header = "ID,Data,From,To"
    body = "\n".join(",".join(r) for r in GOLDEN_IN)
    _write(f"{tmp_dir}/in.csv", (header + "\n" + body + "\n").encode())
    out = repair_history_file(
        spark, f"{tmp_dir}/in.csv", f"{tmp_dir}/out", f"{tmp_dir}/rej", f"{tmp_dir}/log", "ID", "From", "To"
    )
    assert out.columns == ["ID", "Data", "From", "To"]
    assert sorted(tuple(r) for r in out.collect()) == sorted(GOLDEN_OUT)
    totals = spark.read.csv(f"{tmp_dir}/log/totals", header=True).first()
    assert (totals.total_fixes, totals.total_records) == ("4", "6")

    # product names made up for this test
    names = {"a": "Grüner Strom", "b": "Énergie d'été", "c": "夜間電力"}
    ubody = "\n".join(",".join((i, names[d], f, t)) for i, d, f, t in GOLDEN_IN)
    _write(f"{tmp_dir}/uni.csv", b"\xef\xbb\xbf" + (header + "\n" + ubody).encode("utf-8"))
    uout = repair_history_file(
        spark, f"{tmp_dir}/uni.csv", f"{tmp_dir}/uout", f"{tmp_dir}/urej", f"{tmp_dir}/ulog", "ID", "From", "To"
    )
    assert uout.columns[0] == "ID"
    expected = sorted((i, names[d], f, t) for i, d, f, t in GOLDEN_OUT)
    assert sorted(tuple(r) for r in uout.collect()) == expected


def test_repair_file_sets_bad_rows_aside(spark, tmp_dir):
    rows = "ID,Data,From,To\n1,a,2015-01-01,2015-01-10\n1,b,n/a,2015-01-05\n1,c,2015-02-30,2015-03-01\n1,d,,2015-01-02\n"
    _write(f"{tmp_dir}/bad.csv", rows.encode())
    out = repair_history_file(spark, f"{tmp_dir}/bad.csv", f"{tmp_dir}/o", f"{tmp_dir}/r", f"{tmp_dir}/l", "ID", "From", "To")
    assert [tuple(r) for r in out.collect()] == [("1", "a", "2015-01-01", "2015-01-10")]
    rej = {r.Data: r.reason for r in spark.read.csv(f"{tmp_dir}/r", header=True).collect()}
    assert rej == {"b": "bad_format", "c": "bad_format", "d": "missing_bound"}


def test_typed_files_are_not_stored_again_before_the_repair(spark, tmp_dir):
    golden(spark, GOLDEN_IN).write.parquet(f"{tmp_dir}/history")
    history = spark.read.parquet(f"{tmp_dir}/history")
    folder = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)

    def tables_for(stored):
        before = len(list(folder.glob("table-*")))
        rows = sorted(map(tuple, rp.resolve_conflicts(history, SPEC, stored=stored).collect()))
        return rows, len(list(folder.glob("table-*"))) - before

    (rows, few), (same, more) = tables_for(True), tables_for(False)
    assert rows == same and few == more - 1
