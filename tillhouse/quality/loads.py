"""Monitor nightly load volumes to catch missing or duplicated exports before they affect reported revenue."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    explode,
    lead,
    lit,
    sequence,
    when,
)

from tillhouse.operators.joins import union_all
from tillhouse.plans.bronze import read_bronze_folder
from tillhouse.sources.feeds import ORDERS, PRIOR_LINES, SALES, TRAIN_LINES
from tillhouse.sources.scratch import materialize

NIGHTLY_FEEDS = (SALES, ORDERS, PRIOR_LINES, TRAIN_LINES)

# A load is anomalous if its row count is above or below the trailing average by more than this factor.
ANOMALY_FACTOR = 2
BASELINE_DAYS = 14


def watch_loads(*tables: DataFrame) -> DataFrame:
    """Return the load volume and status per feed and day, given the bronze tables of the `NIGHTLY_FEEDS`.

    Each feed's dates run from its first load to the latest load of any feed, so stalled feeds are reported too.
    `status` is `missing` for days with no rows, `low` or `high` relative to `usual_rows`, and otherwise `ok`. The
    windows run over daily totals, so the number of days bounds the size of each window partition.
    """
    load_date = col("_ingest_ts").cast("date").alias("load_date")
    loads = materialize(
        union_all(
            table.select(lit(feed.name).alias("table_name"), load_date, "_source_file")
            for feed, table in zip(NIGHTLY_FEEDS, tables, strict=True)
        )
        .groupBy("table_name", "load_date")
        .agg(
            count_distinct("_source_file").alias("num_files"),
            count("*").alias("num_rows"),
        )
    )

    feed_window = Window.partitionBy("table_name").orderBy("load_date")
    next_load_date = coalesce(
        lead("load_date").over(feed_window),
        loads.agg(date_add(F.max("load_date"), 1)).scalar(),
    )
    day_offset = col("days_after")
    daily_volumes = (
        loads.withColumn("days_to_next", datediff(next_load_date, "load_date"))
        .withColumn("days_after", explode(sequence(lit(0), col("days_to_next") - 1)))
        .select(
            "table_name",
            date_add("load_date", day_offset).alias("load_date"),
            *(
                when(day_offset == 0, col(name)).otherwise(0).alias(name)
                for name in ("num_files", "num_rows")
            ),
        )
    )

    baseline_window = feed_window.rowsBetween(-BASELINE_DAYS, -1)
    row_count = col("num_rows")
    baseline = col("usual_rows")
    status = (
        when(row_count == 0, "missing")
        .when(row_count * ANOMALY_FACTOR < baseline, "low")
        .when(row_count > baseline * ANOMALY_FACTOR, "high")
        .otherwise("ok")
    )
    has_full_baseline = count("*").over(baseline_window) == BASELINE_DAYS
    return daily_volumes.withColumn(
        "usual_rows", when(has_full_baseline, avg(row_count).over(baseline_window))
    ).withColumn("status", status)


def daily_load_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily volume of each nightly feed, flagging missing and anomalous loads."""
    return watch_loads(*read_bronze_folder(spark, data_dir, *NIGHTLY_FEEDS))
