"""Jobs that look up tariff versions for accounts and meters.

Each public function takes the Spark session and the folder holding
``tariff_export.parquet`` and the other table it reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.lookups import latest_per_day, shared_periods
from . import accounts, meters, tariff

PRICE = ["line_no", "rate", "currency", "unit"]


def snapshot_rates(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each account snapshot with the tariff version in force at the start of its day, if any.

    Of several versions in force the one that started last counts, then the later line.
    """
    copies = accounts.snapshots(spark, table_dir).select("snapshot_date", "account_id", "tariff_code")
    versions = tariff.repaired(tariff.export(spark, table_dir), PRICE)
    rates = latest_per_day(versions, copies, "tariff_code", order=["valid_from", "line_no"], columns=PRICE, day="snapshot_date")
    return copies.distinct().join(rates, ["tariff_code", "snapshot_date"], "left").select("snapshot_date", "account_id", "tariff_code", *PRICE)


def meter_price_periods(spark: SparkSession, table_dir: str) -> DataFrame:
    """Which tariff version applied to each meter, and from when to when, to the second.

    Times without a tariff version give no row; versions that overlap give one row each.
    """
    history = meters.meter_history_cleanup(spark, table_dir)
    after = F.col("valid_to").cast("timestamp_ntz")
    # an open period includes its last day
    last = F.when(F.col("valid_to") == F.lit("9999-12-31").cast("date"), F.timestamp_add("SECOND", F.lit(86_399), after)).otherwise(
        F.timestamp_add("SECOND", F.lit(-1), after)
    )
    assigned = history.select(
        "meter_id", "site_id", "seal_date", "tariff_code", F.col("valid_from").cast("timestamp_ntz").alias("valid_from"), last.alias("valid_to")
    )
    versions = tariff.repaired(tariff.export(spark, table_dir), PRICE).select("tariff_code", *PRICE, "valid_from", "valid_to")
    return shared_periods(assigned, versions, "tariff_code").select(
        "meter_id", "site_id", "seal_date", "tariff_code", *PRICE, "valid_from", "valid_to"
    )
