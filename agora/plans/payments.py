"""When the money of paid orders falls due."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.measures import MONEY, month_of
from agora.model import Tables


def instalments_due_by_month(t: Tables) -> DataFrame:
    """Amounts that fall due per month when each payment is split into its monthly instalments.

    The first is due in the purchase month.  Amounts are whole cents that add up to the payment, the larger ones first.
    Re-sent copies of a payment count once; a payment without a number of instalments is one amount.

    Payments alike in month, number of instalments and left-over cents are summed before they
    are spread over the months, so the rows to spread don't grow with the payments.
    """
    paid = t.payments.distinct().where(F.col("payment_value").isNotNull())
    n = F.greatest(F.coalesce("payment_installments", F.lit(1)), F.lit(1)).cast("long")
    amounts = (
        paid.join(t.orders.select("order_id", month_of().alias("bought")), "order_id")
        .select("bought", n.alias("n"), (F.col("payment_value") * 100).cast("long").alias("cents"))
        .withColumn("left_over", F.pmod("cents", "n"))
        .groupBy("bought", "n", "left_over")
        .agg(F.count(F.lit(1)).alias("n_payments"), F.sum(F.expr("(cents - left_over) div n")).alias("each"))
    )
    spread = amounts.select("*", F.explode(F.sequence(F.lit(0), (F.col("n") - 1).cast("int"))).alias("later"))
    cents = F.col("each") + F.when(F.col("later") < F.col("left_over"), F.col("n_payments")).otherwise(0)
    return (
        spread.groupBy(F.add_months("bought", F.col("later")).alias("month"))
        .agg(F.sum("n_payments").alias("n_amounts"), (F.sum(cents.cast("decimal(20,0)")) / 100).cast(MONEY).alias("amount"))
        .orderBy(F.asc_nulls_last("month"))
    )
