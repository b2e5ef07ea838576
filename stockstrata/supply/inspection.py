"""Lead time from inspection lot creation to usage decision."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockstrata.functions.dates import date_literal, in_calendar
from stockstrata.functions.measures import ratio
from stockstrata.lake import Lake
from stockstrata.operators import quantiles
from stockstrata.settings import REPORTING_DATE
from stockstrata.silver import tables as silver
from stockstrata.sources.definitions import REJECTED_PREFIX


def release_lead_time(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = REPORTING_DATE,
) -> DataFrame:
    """Return lot, decision and rejection counts and days to decision, by plant and lot month.

    Decisions dated before lot creation or after the run date are ignored.
    """
    lake = Lake(spark, landing_dir, warehouse_dir)
    group_keys = ["plant_code", "lot_month"]
    lots = lake.silver(silver.QALS, "prueflos", "werk", "ersteldat").where(
        in_calendar("ersteldat")
    )
    is_decided = F.col("ud_date").between(F.col("ersteldat"), date_literal(run_date))
    histogram = (
        lots.join(lake.silver(silver.LATEST_DECISION), "prueflos", "left")
        .groupBy(
            F.col("werk").alias("plant_code"),
            F.trunc("ersteldat", "month").alias("lot_month"),
            F.when(is_decided, F.datediff("ud_date", "ersteldat")).alias("days"),
        )
        .agg(
            F.count("*").alias("lots"),
            F.count_if(is_decided).alias("decided"),
            F.count_if(is_decided & F.col("ud_code").startswith(REJECTED_PREFIX)).alias(
                "rejected"
            ),
        )
    )
    ranked = quantiles.with_ranks(histogram, group_keys, "days", "lots")
    return ranked.groupBy(*group_keys).agg(
        F.sum("lots").alias("lot_count"),
        F.sum("decided").alias("decided_lots"),
        F.sum("rejected").alias("rejected_lots"),
        ratio(F.sum(F.col("days") * F.col("lots")), F.sum("decided")).alias(
            "mean_days"
        ),
        quantiles.median("days").alias("median_days"),
        F.max("days").alias("max_days"),
    )
