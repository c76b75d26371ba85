"""Physical plans of the jobs: no Python evaluation, no cartesian products, no single-task steps."""

import os

import pytest

from spark_validity.plans import accounts, meters, tariff

JOBS = {
    "tariff.resolve_conflicts": tariff.resolve_conflicts,
    "tariff.fixes_per_key": tariff.fixes_per_key,
    "tariff.repair_summary": tariff.repair_summary,
    "tariff.key_batches": tariff.key_batches_query,
    "tariff.detect_conflicts": tariff.detect_conflicts_query,
    "tariff.split_sandwich": tariff.split_sandwich_query,
    "tariff.conflict_profile_by_key": tariff.conflict_profile_by_key,
    "tariff.history_overlap_audit": tariff.history_overlap_audit,
    "tariff.repair_then_coalesce_export": tariff.repair_then_coalesce_export,
    "accounts.snapshot_envelope_repaired": accounts.snapshot_envelope_repaired,
    "accounts.snapshot_history": accounts.snapshot_history,
    "accounts.snapshot_segments_coalesced": accounts.snapshot_segments_coalesced,
    "accounts.envelope_conflict_pairs": accounts.envelope_conflict_pairs,
    "accounts.envelope_repair_day_loss": accounts.envelope_repair_day_loss,
    "meters.coalesce_null_safe": meters.coalesce_null_safe,
    "meters.resolve_conflicts_meters": meters.resolve_conflicts_meters,
    "meters.meter_history_cleanup": meters.meter_history_cleanup,
    "meters.union_versions": meters.union_versions,
    "meters.window_script": meters.window_script,
}

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def unpartitioned_windows(plan: str) -> list[str]:
    """Window nodes printed with two bracket groups (functions, order) have no partitioning."""
    found = []
    for line in plan.splitlines():
        if "Window [" not in line:
            continue
        text, depth, groups = line[line.index("Window [") + len("Window ") :], 0, 0
        for ch in text:
            if ch == "[":
                depth += 1
                groups += depth == 1
            elif ch == "]":
                depth -= 1
        if groups < 3:
            found.append(line.strip())
    return found


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_has_no_forbidden_operators(spark, data_root, name):
    plan = plan_text(JOBS[name](spark, os.path.join(data_root, "sf0.001")))
    found = [op for op in FORBIDDEN if op in plan]
    assert not found, f"{name} plan contains {found}"
    assert not unpartitioned_windows(plan), f"{name} plan has a window without partitioning"


def test_the_check_sees_an_unpartitioned_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(5).withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert unpartitioned_windows(plan_text(df))


def test_scans_read_only_needed_columns(spark, data_root):
    df = tariff.detect_conflicts_query(spark, os.path.join(data_root, "sf0.001"))
    schemas = [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "ReadSchema" in line]
    assert schemas and all("label" not in s and "rate" not in s for s in schemas)
