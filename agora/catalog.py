"""Named queries over a folder of Parquet tables.

Each function here takes ``(spark, folder)``, reads the marketplace tables
from ``{folder}/{table}.parquet`` and returns the lazy result of one report,
chart dataset or operator with its default parameters.  They are the
command-line and scheduling surface of the library; the functions they wrap
take a :class:`~agora.model.Tables` set and parameters.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from agora.jobs import clean, export, report_files as files, seed
from agora.model import Tables
from agora.plans import baskets, breakdowns, charts, customers, delivery, geo, payments, quality, reports, reviews, sketches
from agora.sources.storage import scratch_path

Query = Callable[[SparkSession, str], DataFrame]


def on_folder(fn: Callable[..., DataFrame]) -> Query:
    """Wrap ``fn(tables)`` as ``query(spark, folder)``."""

    @wraps(fn)
    def query(spark: SparkSession, folder: str) -> DataFrame:
        return fn(Tables.parquet(spark, folder))

    return query


def writing_to_scratch(fn: Callable[..., DataFrame], purpose: str) -> Query:
    """Wrap ``fn(tables, dest)`` as ``query(spark, folder)`` writing under the shared folder.

    The destination is a fresh path under ``spark.checkpoint.dir``, which the
    cluster names for data every executor can reach.  ``query.writes_to``
    takes the destination as its third argument.
    """

    def writes_to(spark: SparkSession, folder: str, dest: str) -> DataFrame:
        return fn(Tables.parquet(spark, folder), dest)

    @wraps(fn)
    def query(spark: SparkSession, folder: str) -> DataFrame:
        return writes_to(spark, folder, scratch_path(spark, purpose))

    query.writes_to = writes_to
    return query


def seeded_orders(spark: SparkSession, folder: str) -> DataFrame:
    """100 synthetic delivered orders timed around a fixed reference time, seed 0."""
    return seed.seed_orders(Tables.parquet(spark, folder), n=100, as_of=SEED_AS_OF, seed=0)


# Reference time of the demonstration orders made by ``seeded_orders``.
SEED_AS_OF = "2019-09-01 12:00:00"

# Business reports and exploration.
monthly_revenue = on_folder(reports.monthly_revenue)
top_categories = on_folder(reports.top_categories)
top_cities_orders = on_folder(reports.top_cities_orders)
avg_order_value = on_folder(reports.avg_order_value)
payment_mix = on_folder(reports.payment_mix)
delivery_speed_by_month = on_folder(reports.delivery_speed_by_month)
top_sellers_revenue = on_folder(reports.top_sellers_revenue)
order_status_distribution = on_folder(reports.order_status_distribution)
avg_freight_share_pct = on_folder(reports.avg_freight_share_pct)
fastest_categories = on_folder(reports.fastest_categories)
table_preview = on_folder(reports.table_preview)
recent_orders = on_folder(reports.recent_orders)
status_time_range = on_folder(reports.status_time_range)
orders_with_customer = on_folder(reports.orders_with_customer)

# Chart datasets.
pie_gmv_by_category = on_folder(charts.pie_gmv_by_category)
bar_top_states_gmv = on_folder(charts.bar_top_states_gmv)
barh_top_sellers_gmv = on_folder(charts.barh_top_sellers_gmv)
line_monthly_gmv = on_folder(charts.line_monthly_gmv)
hist_delivery_delay_days = on_folder(charts.hist_delivery_delay_days)
scatter_items_vs_payment = on_folder(charts.scatter_items_vs_payment)
monthly_category_gmv = on_folder(charts.monthly_category_gmv)
monthly_category_panel = on_folder(charts.monthly_category_panel)
delivery_delay_histogram = on_folder(charts.delivery_delay_histogram)
category_gmv_share = on_folder(charts.category_gmv_share)

# Reusable operators applied to the marketplace tables.
lookup_with_fallback = on_folder(breakdowns.product_labels)
share_of_total = on_folder(breakdowns.state_order_shares)
top_ranks_with_other = on_folder(breakdowns.top_city_ranks_with_other)
fold_to_top_n = on_folder(charts.fold_monthly_category_gmv)
densify = on_folder(charts.densify_monthly_category_gmv)
histogram = on_folder(breakdowns.price_cents_histogram)
numeric_profile = on_folder(breakdowns.basket_profile)
numeric_profile_approx = on_folder(breakdowns.basket_profile_approx)

# Delivery, seller and panel analyses.
monthly_kpi_panel = on_folder(delivery.monthly_kpi_panel)
delivery_lateness_by_month = on_folder(delivery.delivery_lateness_by_month)
delivery_speed_by_state = on_folder(delivery.delivery_speed_by_state)
seller_scorecard = on_folder(delivery.seller_scorecard)
state_to_state_gmv = on_folder(delivery.state_to_state_gmv)
gmv_rollup_state_category = on_folder(delivery.gmv_rollup_state_category)
category_month_growth = on_folder(delivery.category_month_growth)
order_lifecycle_durations = on_folder(delivery.order_lifecycle_durations)
seller_handoff_lateness = on_folder(delivery.seller_handoff_lateness)
freight_share_by_category = on_folder(delivery.freight_share_by_category)
late_delivery_by_seller_state = on_folder(delivery.late_delivery_by_seller_state)
daily_order_backlog = on_folder(delivery.daily_order_backlog)

# Payments.
instalments_due_by_month = on_folder(payments.instalments_due_by_month)

# Customer loyalty.
repeat_buyer_share_by_month = on_folder(customers.repeat_buyer_share_by_month)
first_purchase_cohorts = on_folder(customers.first_purchase_cohorts)

customer_rfm_scores = writing_to_scratch(customers.customer_rfm_scores, "customer_rfm_scores")
products_bought_together = on_folder(baskets.products_bought_together)

# Reviews.
review_score_by_lateness = on_folder(reviews.review_score_by_lateness)
review_terms_by_score = on_folder(reviews.review_terms_by_score)
bad_review_risk = on_folder(reviews.bad_review_risk)

# Places.
normalized_city_orders = on_folder(geo.normalized_city_orders)
zip_centroids = on_folder(geo.zip_centroids)
seller_customer_distance = on_folder(geo.seller_customer_distance)

# Approximate answers for very large inputs.
approx_distinct_buyers_by_month = on_folder(sketches.approx_distinct_buyers_by_month)
approx_delivery_days_median_by_category = on_folder(sketches.approx_delivery_days_median_by_category)
approx_top_sellers = on_folder(sketches.approx_top_sellers)

# Data quality.
primary_key_violations = on_folder(quality.primary_key_violations)
foreign_key_violations = on_folder(quality.foreign_key_violations)
validation_summary = on_folder(quality.validation_summary)
column_null_profile = on_folder(quality.column_null_profile)
untranslated_categories = on_folder(quality.untranslated_categories)
payment_reconciliation = on_folder(quality.payment_reconciliation)

# Jobs that write their results and return what was written.
csv_export = writing_to_scratch(export.monthly_revenue_csv, "csv_export")
report_exports = writing_to_scratch(export.export_reports, "report_exports")
report_files = writing_to_scratch(files.write_report_files, "report_files")
report_bundle = writing_to_scratch(export.export_bundle, "report_bundle")
partitioned_order_lines_export = writing_to_scratch(export.export_order_lines_by_month, "order_lines_by_month")
clean_fact_tables = writing_to_scratch(clean.clean_fact_tables, "clean_fact_tables")

# Analyses that lay out intermediate data in the shared work folder.
seller_gmv_concentration = writing_to_scratch(delivery.seller_gmv_concentration, "seller_gmv_concentration")
seed_orders = seeded_orders
