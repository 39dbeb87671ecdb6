"""Write reports and chart datasets out as CSV files, table bundles or partitioned folders.

Every job writes a new version under its destination and publishes it only
when all of its outputs have committed (see :mod:`agora.sources.storage`),
which is how a rerun replaces the previous output.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.functions.measures import MONEY, gross, month_of
from agora.model import Tables
from agora.plans import charts, reports
from agora.sources.csv import read_csv, write_csv
from agora.sources.storage import data_path, new_version, publish

Report = Callable[[Tables], DataFrame]

# The ten business reports, in the order they run.
BUSINESS_REPORTS: tuple[tuple[str, Report], ...] = (
    ("monthly_revenue", reports.monthly_revenue),
    ("top_categories", reports.top_categories),
    ("top_cities_orders", reports.top_cities_orders),
    ("avg_order_value", reports.avg_order_value),
    ("payment_mix", reports.payment_mix),
    ("delivery_speed_by_month", reports.delivery_speed_by_month),
    ("top_sellers_revenue", reports.top_sellers_revenue),
    ("order_status_distribution", reports.order_status_distribution),
    ("avg_freight_share_pct", reports.avg_freight_share_pct),
    ("fastest_categories", reports.fastest_categories),
)

# The six chart datasets of the report bundle.
CHART_DATASETS: tuple[tuple[str, Report], ...] = (
    ("pie_gmv_by_category", charts.pie_gmv_by_category),
    ("bar_top_states_gmv", charts.bar_top_states_gmv),
    ("barh_top_sellers_gmv", charts.barh_top_sellers_gmv),
    ("line_monthly_gmv", charts.line_monthly_gmv),
    ("hist_delivery_delay_days", charts.hist_delivery_delay_days),
    ("scatter_items_vs_payment", charts.scatter_items_vs_payment),
)


def export_csv(spark: SparkSession, name: str, df: DataFrame, dest: str, single_file: bool = True) -> DataFrame:
    """Write one result as CSV with a header as a new published version; return it read back.

    Finished reports are small and fit one file; pass ``single_file=False`` for results that grow with the data.
    """
    version = new_version()
    path = f"{data_path(dest, version)}/{name}"
    write_csv(df, path, single_file)
    publish(spark, dest, version)
    return read_csv(spark, path, df.schema)


def monthly_revenue_csv(t: Tables, dest: str) -> DataFrame:
    """Monthly revenue written as CSV under ``dest``; returns the rows read back."""
    return export_csv(t.spark, "monthly_revenue", reports.monthly_revenue(t), dest)


def export_reports(
    t: Tables, dest: str, report_list: Sequence[tuple[str, Report]] = BUSINESS_REPORTS
) -> DataFrame:
    """Run the reports in order, writing each as its own CSV output; return each row count.

    Counts are read back from the written files.  A failing report raises:
    later reports are not run and the new version is not published.
    """
    spark = t.spark
    version = new_version()
    root = data_path(dest, version)
    counts = []
    for name, report in report_list:
        df = report(t)
        write_csv(df, f"{root}/{name}", single_file=True)
        counts.append((name, read_csv(spark, f"{root}/{name}", df.schema).count()))
    publish(spark, dest, version)
    return spark.createDataFrame(counts, "report_name string, n_rows bigint")


def export_bundle(
    t: Tables, dest: str, datasets: Sequence[tuple[str, Report]] = CHART_DATASETS
) -> DataFrame:
    """Write the chart datasets together as Parquet tables in one version; return their row counts."""
    spark = t.spark
    version = new_version()
    root = data_path(dest, version)
    for name, dataset in datasets:
        dataset(t).write.mode("errorifexists").parquet(f"{root}/{name}")
    publish(spark, dest, version)
    counts = [(name, spark.read.parquet(f"{root}/{name}").count()) for name, _ in datasets]
    return spark.createDataFrame(counts, "name string, n_rows bigint")


def export_order_lines_by_month(t: Tables, dest: str) -> DataFrame:
    """Write order lines with their order's status and purchase time, partitioned by purchase month.

    Rows are gathered by month in partitions of even size, so a month holding a
    large share of the data is written by as many tasks as it needs.  Returns, read back from
    the written folder, the rows and gross per month partition.
    """
    spark = t.spark
    orders = t.orders.select("order_id", "order_status", "order_purchase_timestamp")
    lines = t.items.join(orders, "order_id").withColumn("month", month_of())
    version = new_version()
    root = data_path(dest, version)
    (
        lines.hint("rebalance", F.col("month"))
        .write.mode("errorifexists")
        .partitionBy("month")
        .parquet(root)
    )
    publish(spark, dest, version)
    written = spark.read.schema(lines.schema).parquet(root)
    return (
        written.groupBy(F.col("month").cast("date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sum(gross()).cast(MONEY).alias("gross"),
        )
        .orderBy(F.asc_nulls_last("month"))
    )
