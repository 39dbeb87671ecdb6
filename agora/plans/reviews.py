"""What order reviews say: satisfaction against lateness, words of unhappy buyers, risk of a bad review.

A review that was sent again with the same content counts once.  A score of 1 or 2 is bad.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora.functions.measures import DELIVERED, MICROS_PER_DAY, delivery_micros, ratio_half_up
from agora.functions.text import folded_words
from agora.model import Tables
from agora.plans.common import delivered_orders

# From here on a delivery time no longer tells orders apart.
MAX_WEEKS = 4
# Reviews that a group of orders needs for its own share to weigh as much as that of the larger group around it.
PRIOR_REVIEWS = 200


def _scored(t: Tables) -> DataFrame:
    """Distinct reviews with a score."""
    return t.reviews.where(F.col("review_score").isNotNull()).distinct()


def _n_bad() -> Column:
    return F.count(F.when(F.col("review_score") <= 2, 1))


def review_score_by_lateness(t: Tables) -> DataFrame:
    """Reviews of delivered orders per day of lateness: their number, mean score and percent of bad ones.

    Lateness is in calendar days from the promised to the actual delivery
    date, negative when early.  Reviews are summed per order before the join.
    """
    per_order = _scored(t).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("review_score").alias("score"), _n_bad().alias("bad")
    )
    late = F.date_diff("order_delivered_customer_date", "order_estimated_delivery_date")
    orders = delivered_orders(t, late.alias("days_late")).where(F.col("days_late").isNotNull())
    return (
        orders.join(per_order, "order_id")
        .groupBy("days_late")
        .agg(F.sum("n").alias("n_reviews"), F.sum("score").alias("score"), F.sum("bad").alias("bad"))
        .select(
            "days_late",
            "n_reviews",
            ratio_half_up(F.col("score"), F.col("n_reviews"), 2, 12).alias("avg_score"),
            ratio_half_up(F.col("bad") * 100, F.col("n_reviews"), 2, 5).alias("pct_bad"),
        )
        .orderBy("days_late")
    )


def review_terms_by_score(t: Tables) -> DataFrame:
    """Per word of the review messages: reviews that use it, bad ones among them, and their mean score.

    Case and accents don't matter, and a word counts once per review.
    """
    told = _scored(t).where(F.col("review_comment_message").isNotNull())
    words = told.select("review_score", F.explode(F.array_distinct(folded_words(F.col("review_comment_message")))).alias("word"))
    return (
        words.groupBy("word")
        .agg(F.count(F.lit(1)).alias("n_reviews"), _n_bad().alias("n_bad"), F.sum("review_score").alias("score"))
        .select("word", "n_reviews", "n_bad", ratio_half_up(F.col("score"), F.col("n_reviews"), 2, 12).alias("avg_score"))
    )


def bad_review_risk(t: Tables, cutoff: str = "2019-01-01 00:00:00") -> DataFrame:
    """Probability ``p_bad`` that the review of an order delivered from ``cutoff`` on will be bad.

    Learned from reviews created before ``cutoff``.  Orders are grouped by
    whether they came late and by the weeks they took.  A group's share of bad
    reviews is drawn towards that of all orders as punctual, and that one
    towards the share of all, the more the fewer reviews there are.  So every
    order gets a probability strictly between 0 and 1, also without any review.
    """
    since = F.lit(cutoff).cast("timestamp_ntz")
    late = F.coalesce(F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"), F.lit(False))
    weeks = F.floor(delivery_micros() / F.lit(7 * MICROS_PER_DAY)).cast("int")
    group = (late.alias("late"), F.coalesce(F.least(F.greatest(weeks, F.lit(0)), F.lit(MAX_WEEKS)), F.lit(-1)).alias("weeks"))
    delivered = F.col("order_status") == DELIVERED

    known = _scored(t).where(F.col("review_creation_date") < since).select("order_id", "review_score")
    learned = known.join(t.orders.where(delivered).select("order_id", *group), "order_id")
    counts = learned.groupBy("late", "weeks").agg(F.count(F.lit(1)).alias("n"), _n_bad().alias("bad"))
    # Two kinds of punctuality and a few weeks: a handful of rows, whatever the input.
    cells = F.broadcast(counts)
    by_late = F.broadcast(counts.groupBy("late").agg(F.sum("n").alias("n_late"), F.sum("bad").alias("bad_late")))
    overall = counts.agg(((F.coalesce(F.sum("bad"), F.lit(0)) + 1) / (F.coalesce(F.sum("n"), F.lit(0)) + 2)).alias("p")).scalar()

    def drawn(bad: str, n: str, towards: Column) -> Column:
        return (F.coalesce(F.col(bad), F.lit(0)) + towards * PRIOR_REVIEWS) / (F.coalesce(F.col(n), F.lit(0)) + PRIOR_REVIEWS)

    asked = t.orders.where(delivered & (F.col("order_delivered_customer_date") >= since)).select("order_id", *group)
    return asked.join(by_late, "late", "left").join(cells, ["late", "weeks"], "left").select(
        "order_id", drawn("bad", "n", drawn("bad_late", "n_late", overall)).alias("p_bad")
    )
