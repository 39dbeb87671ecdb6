"""Delivery, seller and panel analyses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from agora.functions.measures import (
    DELIVERED,
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MONEY,
    REVENUE_STATUSES,
    cents,
    delivery_micros,
    duration_micros,
    gross,
    mean_half_up,
    month_of,
    ratio_half_up,
)
from agora.model import Tables
from agora.operators.ranking import row_number_within
from agora.plans.common import labeled_products, monthly_category_gmv_rows


def monthly_kpi_panel(t: Tables) -> DataFrame:
    """One row per purchase month: orders, revenue, GMV and mean delivery days side by side.

    Lines are summed per order (gross and price) before the one left join to
    orders, so the four measures come from a single pass over each table.
    """
    per_order = t.items.groupBy("order_id").agg(
        F.sum(gross()).alias("gross"), F.sum("price").alias("price")
    )
    orders = t.orders.select(
        "order_id",
        "order_status",
        month_of().alias("month"),
        delivery_micros().alias("micros"),
    )
    joined = orders.join(per_order, "order_id", "left")
    status = F.col("order_status")
    return (
        joined.groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("n_orders"),
            F.sum(F.when(status.isin(*REVENUE_STATUSES), F.col("gross"))).cast(MONEY).alias("revenue"),
            F.sum(F.when(status == DELIVERED, F.col("price"))).cast(MONEY).alias("gmv"),
            mean_half_up(F.sum("micros"), F.count("micros"), MICROS_PER_DAY).alias("avg_days"),
        )
        .orderBy(F.asc_nulls_last("month"))
    )


def delivery_lateness_by_month(t: Tables) -> DataFrame:
    """Share of delivered orders that arrived after the promised date, and mean lateness."""
    kept = t.orders.where(
        (F.col("order_status") == DELIVERED)
        & F.col("order_delivered_customer_date").isNotNull()
        & F.col("order_estimated_delivery_date").isNotNull()
    )
    late = F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")
    lateness = duration_micros("order_estimated_delivery_date", "order_delivered_customer_date")
    return (
        kept.select(month_of().alias("month"), late.alias("late"), F.when(late, lateness).alias("late_micros"))
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("n_orders"),
            F.count(F.when(F.col("late"), 1)).alias("n_late"),
            F.sum("late_micros").alias("late_micros"),
        )
        .select(
            "month",
            "n_orders",
            "n_late",
            ratio_half_up(F.col("n_late") * F.lit(100), F.col("n_orders"), 2, 5).alias("pct_late"),
            mean_half_up(F.col("late_micros"), F.col("n_late"), MICROS_PER_DAY).alias("avg_days_late"),
        )
        .orderBy(F.asc_nulls_last("month"))
    )


def delivery_speed_by_state(t: Tables) -> DataFrame:
    """Mean delivery days and order count per customer state, over orders with a delivery time."""
    per_customer = (
        t.orders.where(
            F.col("order_delivered_customer_date").isNotNull() & F.col("customer_id").isNotNull()
        )
        .select("customer_id", delivery_micros().alias("micros"))
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("micros").alias("micros"), F.count("micros").alias("n_timed"))
    )
    return (
        per_customer.join(t.customers.select("customer_id", "customer_state"), "customer_id")
        .groupBy(F.col("customer_state").alias("state"))
        .agg(
            F.sum("n").cast("bigint").alias("n_orders"),
            mean_half_up(F.sum("micros"), F.sum("n_timed"), MICROS_PER_DAY).alias("avg_days"),
        )
        .orderBy(F.desc("n_orders"), F.asc_nulls_last("state"))
    )


def seller_scorecard(t: Tables) -> DataFrame:
    """One row per seller on a joined line: orders, lines, revenue, delivered GMV, mean days.

    Lines are first combined per (seller, order), which makes the distinct
    order count a plain count and spreads a dominant seller over many tasks.
    """
    orders = t.orders.select("order_id", "order_status", delivery_micros().alias("micros"))
    lines = t.items.where(F.col("seller_id").isNotNull()).select(
        "order_id", "seller_id", gross().alias("gross"), "price"
    )
    per_pair = (
        lines.join(orders, "order_id")
        .groupBy("seller_id", "order_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("gross").alias("gross"),
            F.sum(F.when(F.col("order_status") == DELIVERED, F.col("price"))).alias("gmv"),
            F.first("micros").alias("micros"),
        )
    )
    per_seller = per_pair.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("n").cast("bigint").alias("n_items"),
        F.sum("gross").cast(MONEY).alias("revenue"),
        F.sum("gmv").cast(MONEY).alias("gmv"),
        F.sum(F.col("micros") * F.col("n")).alias("line_micros"),
        F.sum(F.when(F.col("micros").isNotNull(), F.col("n"))).alias("n_timed"),
    )
    return (
        per_seller.join(t.sellers.select("seller_id", "seller_city", "seller_state"), "seller_id", "left")
        .select(
            "seller_id",
            "seller_city",
            "seller_state",
            "n_orders",
            "n_items",
            "revenue",
            "gmv",
            mean_half_up(F.col("line_micros"), F.col("n_timed"), MICROS_PER_DAY).alias("avg_days"),
        )
        .orderBy("seller_id")
    )


def _delivered_lines_per_seller_customer(t: Tables) -> DataFrame:
    orders = t.orders.where(F.col("order_status") == DELIVERED).select("order_id", "customer_id")
    return (
        t.items.select("order_id", "seller_id", "price")
        .join(orders, "order_id")
        .groupBy("seller_id", "customer_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("gmv"))
    )


def state_to_state_gmv(t: Tables) -> DataFrame:
    """Delivered GMV and line count per (seller state, customer state) pair.

    Lines are reduced per (seller, customer), then per (seller, customer
    state) before sellers are joined, so a dominant seller reaches that join
    as at most one row per customer state instead of one per line.
    """
    per_seller_state = (
        _delivered_lines_per_seller_customer(t)
        .join(t.customers.select("customer_id", "customer_state"), "customer_id")
        .groupBy("seller_id", "customer_state")
        .agg(F.sum("n").alias("n"), F.sum("gmv").alias("gmv"))
    )
    pairs = per_seller_state.join(t.sellers.select("seller_id", "seller_state"), "seller_id")
    return (
        pairs.groupBy("seller_state", "customer_state")
        .agg(F.sum("n").cast("bigint").alias("n_items"), F.sum("gmv").cast(MONEY).alias("gmv"))
        .withColumn(
            "same_state",
            F.coalesce(F.col("seller_state") == F.col("customer_state"), F.lit(False)),
        )
        .orderBy(F.desc_nulls_first("gmv"), F.asc_nulls_last("seller_state"), F.asc_nulls_last("customer_state"))
    )


def late_delivery_by_seller_state(t: Tables) -> DataFrame:
    """Share of late delivered lines for each (seller state, customer state) route.

    A line is late when its order reached the customer after the promised
    date; lines of delivered orders lacking either date are left out.  Lines
    are reduced per (seller, customer) and then per (seller, customer state)
    before sellers are joined, as in :func:`state_to_state_gmv`.
    """
    orders = t.orders.where(
        (F.col("order_status") == DELIVERED)
        & F.col("order_delivered_customer_date").isNotNull()
        & F.col("order_estimated_delivery_date").isNotNull()
    ).select(
        "order_id",
        "customer_id",
        (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")).alias("late"),
    )
    per_seller_state = (
        t.items.select("order_id", "seller_id")
        .join(orders, "order_id")
        .groupBy("seller_id", "customer_id")
        .agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("late"), 1)).alias("n_late"))
        .join(t.customers.select("customer_id", "customer_state"), "customer_id")
        .groupBy("seller_id", "customer_state")
        .agg(F.sum("n").alias("n"), F.sum("n_late").alias("n_late"))
    )
    pairs = per_seller_state.join(t.sellers.select("seller_id", "seller_state"), "seller_id")
    return (
        pairs.groupBy("seller_state", "customer_state")
        .agg(F.sum("n").cast("bigint").alias("n_lines"), F.sum("n_late").cast("bigint").alias("n_late"))
        .withColumn("pct_late", ratio_half_up(F.col("n_late") * F.lit(100), F.col("n_lines"), 2, 5))
        .orderBy(F.desc("n_late"), F.asc_nulls_last("seller_state"), F.asc_nulls_last("customer_state"))
    )


def gmv_rollup_state_category(t: Tables) -> DataFrame:
    """Delivered GMV by customer state and label, with state subtotals and a grand total.

    ``level`` is 2 for (state, label) rows, 1 for state subtotals and 0 for
    the grand total, so a null state or label is told apart from a subtotal.
    """
    orders = t.orders.where(F.col("order_status") == DELIVERED).select("order_id", "customer_id")
    per_customer_product = (
        t.items.select("order_id", "product_id", "price")
        .join(orders, "order_id")
        .groupBy("customer_id", "product_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("gmv"))
    )
    per_state_product = (
        per_customer_product.join(t.customers.select("customer_id", "customer_state"), "customer_id")
        .groupBy("customer_state", "product_id")
        .agg(F.sum("n").alias("n"), F.sum("gmv").alias("gmv"))
    )
    labeled = per_state_product.join(labeled_products(t), "product_id").select(
        F.col("customer_state").alias("state"), F.col("category_label").alias("category"), "n", "gmv"
    )
    cells = labeled.groupBy("state", "category").agg(F.sum("n").alias("n"), F.sum("gmv").alias("gmv"))
    # A rollup of no rows has no grand total; a total over the whole table always has its row.
    total = cells.select(F.coalesce(F.sum("n"), F.lit(0)).alias("n_items"), F.sum("gmv").cast(MONEY).alias("gmv")).select(
        F.lit(0).alias("level"), F.lit(None).cast("string").alias("state"), F.lit(None).cast("string").alias("category"), "n_items", "gmv"
    )
    return (
        cells.rollup("state", "category")
        .agg(
            (F.lit(2) - F.grouping("state") - F.grouping("category")).cast("int").alias("level"),
            F.sum("n").cast("bigint").alias("n_items"),
            F.sum("gmv").cast(MONEY).alias("gmv"),
        )
        .select("level", "state", "category", "n_items", "gmv")
        .where("level > 0")
        .unionByName(total)
        .orderBy("level", F.asc_nulls_last("state"), F.asc_nulls_last("category"))
    )


def category_month_growth(t: Tables) -> DataFrame:
    """Per label and month: delivered GMV, the previous calendar month's GMV and the change.

    A window per label looks one row back; the previous row counts only when
    it is exactly the month before (gaps are not bridged).  Each window
    partition holds one label's months, so it stays small however large the
    input is.
    """
    rows = monthly_category_gmv_rows(t).where(F.col("month").isNotNull())
    w = Window.partitionBy("category").orderBy("month")
    prev_month = F.lag("month").over(w)
    prev_gmv = F.lag("gmv").over(w)
    with_prev = rows.select(
        "month",
        "category",
        "gmv",
        F.when(prev_month == F.add_months(F.col("month"), -1), prev_gmv).alias("prev_gmv"),
    )
    change = ratio_half_up(
        (F.col("gmv") - F.col("prev_gmv")) * F.lit(100) * F.lit(100),
        F.col("prev_gmv") * F.lit(100),
        2,
        18,
    )
    return with_prev.withColumn("change_pct", change).orderBy(
        F.asc_nulls_last("category"), "month"
    )


def order_lifecycle_durations(t: Tables) -> DataFrame:
    """Per purchase month of delivered orders: mean hours to approval, days to carrier, days in transit."""
    approve = duration_micros("order_purchase_timestamp", "order_approved_at")
    carrier = duration_micros("order_approved_at", "order_delivered_carrier_date")
    transit = duration_micros("order_delivered_carrier_date", "order_delivered_customer_date")
    return (
        t.orders.where(F.col("order_status") == DELIVERED)
        .select(month_of().alias("month"), approve.alias("a"), carrier.alias("c"), transit.alias("t"))
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("n_orders"),
            mean_half_up(F.sum("a"), F.count("a"), MICROS_PER_HOUR).alias("avg_approve_hours"),
            mean_half_up(F.sum("c"), F.count("c"), MICROS_PER_DAY).alias("avg_carrier_days"),
            mean_half_up(F.sum("t"), F.count("t"), MICROS_PER_DAY).alias("avg_transit_days"),
        )
        .orderBy(F.asc_nulls_last("month"))
    )


def seller_handoff_lateness(t: Tables) -> DataFrame:
    """Per seller, the share of lines handed to the carrier after the line's shipping limit."""
    orders = t.orders.where(F.col("order_delivered_carrier_date").isNotNull()).select(
        "order_id", "order_delivered_carrier_date"
    )
    lines = t.items.where(F.col("seller_id").isNotNull() & F.col("shipping_limit_date").isNotNull()).select(
        "order_id", "seller_id", "shipping_limit_date"
    )
    late = F.col("order_delivered_carrier_date") > F.col("shipping_limit_date")
    return (
        lines.join(orders, "order_id")
        .groupBy("seller_id")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.count(F.when(late, 1)).alias("n_late"))
        .withColumn("pct_late", ratio_half_up(F.col("n_late") * F.lit(100), F.col("n_lines"), 2, 5))
        .orderBy(F.desc("n_late"), "seller_id")
    )


def freight_share_by_category(t: Tables) -> DataFrame:
    """Mean freight share of line gross per category label, as a percent, over all lines."""
    share = F.try_divide(F.col("freight_value"), gross())
    scaled = (share * F.lit(10**16)).cast("decimal(38,0)")
    per_product = (
        t.items.select("product_id", scaled.alias("s"))
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("s").alias("s"), F.count("s").alias("n_s"))
    )
    return (
        per_product.join(labeled_products(t), "product_id")
        .groupBy(F.col("category_label").alias("category"))
        .agg(
            F.sum("n").cast("bigint").alias("n_items"),
            ratio_half_up(
                F.sum("s") * F.lit(100),
                F.sum("n_s").cast("decimal(38,0)") * F.lit(10**16),
                2,
                10,
            ).alias("avg_freight_share_pct"),
        )
        .orderBy(F.asc_nulls_last("category"))
    )


def seller_gmv_concentration(t: Tables, workdir: str, top_pct: int = 1) -> DataFrame:
    """Per purchase month, the share of delivered GMV taken by the top ``top_pct`` % of sellers.

    The top group of a month is its ``ceil(top_pct % of n_sellers)`` sellers
    with the highest GMV, where ``n_sellers`` counts the sellers with a
    delivered line that month (lines without a seller are left out).  Sellers
    are ranked within their month by :func:`row_number_within`, which spreads
    a month over many tasks, so a month holding most of the data does not
    land in one task; ``workdir`` is a fresh folder for its range layout.
    ``pct_top`` is null for a month whose GMV is zero.
    """
    orders = t.orders.where(F.col("order_status") == DELIVERED).select("order_id", month_of().alias("month"))
    per_seller = (
        t.items.where(F.col("seller_id").isNotNull())
        .select("order_id", "seller_id", "price")
        .join(orders, "order_id")
        .groupBy("month", "seller_id")
        .agg(F.coalesce(F.sum("price"), F.lit(0)).cast(MONEY).alias("gmv"))
    )
    ranked = row_number_within(per_seller, "month", "gmv", workdir, out="rank")
    months = (
        ranked.groupBy(F.col("month").alias("__m"))
        .agg(F.count(F.lit(1)).alias("n_sellers"))
        .withColumn("n_top_sellers", F.floor((F.col("n_sellers") * F.lit(top_pct) + F.lit(99)) / F.lit(100)))
    )
    # One row per purchase month: bounded by the span of time, not by volume.
    sized = ranked.join(F.broadcast(months), ranked["month"].eqNullSafe(months["__m"]))
    top = F.col("rank") <= F.col("n_top_sellers")
    return (
        sized.groupBy("month", "n_sellers", "n_top_sellers")
        .agg(
            F.sum("gmv").cast(MONEY).alias("gmv"),
            F.coalesce(F.sum(F.when(top, F.col("gmv"))), F.lit(0)).cast(MONEY).alias("top_gmv"),
        )
        .select(
            "month",
            "n_sellers",
            F.col("n_top_sellers").cast("bigint").alias("n_top_sellers"),
            "gmv",
            "top_gmv",
            ratio_half_up(cents(F.col("top_gmv")) * F.lit(100), cents(F.col("gmv")), 2, 5).alias("pct_top"),
        )
        .orderBy(F.asc_nulls_last("month"))
    )


def daily_order_backlog(t: Tables) -> DataFrame:
    """Orders waiting for hand-over, on their way, and overdue in either stage, for every calendar day.

    A stage lasts from its start date to the day before its end date.  Without an end it is still open if
    the order's status says so, and else covers no day.  An order is overdue on days after its promised date.

    Every order gives a few changes of the counts, summed per day; only the calendar itself is then added up in order.
    """
    steps = ("order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date")
    approved, handed_over, arrived = (F.to_date(c) for c in steps)
    overdue_from = F.date_add(F.to_date("order_estimated_delivery_date"), 1)

    def stage(count: str, start: Column, end: Column, open_statuses: tuple[str, ...]) -> list[Column]:
        still_open = end.isNull() & F.col("order_status").isin(*open_statuses)
        late = F.when(start.isNotNull() & overdue_from.isNotNull(), F.greatest(start, overdue_from))
        changes = []
        for name, begin in ((count, start), ("n_overdue", late)):
            counted = still_open | (begin < end)
            changes += [
                F.struct(F.when(counted, day).alias("day"), F.lit(name).alias("count"), F.lit(change).alias("change"))
                for day, change in ((begin, 1), (end, -1))
            ]
        return changes

    changes = F.array(
        *stage("n_to_ship", approved, handed_over, ("approved", "invoiced", "processing")),
        *stage("n_in_transit", handed_over, arrived, ("shipped",)),
    )
    counts = ("n_to_ship", "n_in_transit", "n_overdue")
    per_day = (
        t.orders.select(F.inline(changes))
        .where("day IS NOT NULL")
        .groupBy("day")
        .agg(*[F.sum(F.when(F.col("count") == c, F.col("change"))).alias(c) for c in counts])
    )
    dates = t.orders.select(F.explode(F.array(approved, handed_over, arrived)).alias("day"))
    calendar = dates.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = calendar.select(F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (
        calendar.join(per_day, "day", "left")
        .select("day", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in counts])
        .orderBy("day")
    )
