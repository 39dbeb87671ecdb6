"""Risk of a bad review, learned from made-up reviews."""

from __future__ import annotations

import os

from agora.model import SCHEMAS, Tables
from agora.plans.reviews import bad_review_risk
from tests.edge_tables import empty_tables, ts


def test_risk_without_reviews_lies_between_zero_and_one(spark):
    orders = spark.createDataFrame([("o", None, "delivered", None, None, None, ts("2019-02-01 00:00:00"), None)], SCHEMAS["order_headers"])
    got = bad_review_risk(empty_tables(spark).replace(order_headers=orders)).collect()
    assert [tuple(r) for r in got] == [("o", 0.5)]


def test_risk_is_as_good_as_judging_by_lateness_alone(spark, data_root):
    t = Tables.parquet(spark, os.path.join(data_root, "sf0.1"))
    bad_review_risk(t).createOrReplaceTempView("risk")
    t.reviews.distinct().where("review_score is not null").createOrReplaceTempView("scored")
    t.orders.createOrReplaceTempView("placed")
    model, rule, n = spark.sql(
        """
        with judged as (
            select order_id, int(review_score <= 2) as bad, review_creation_date < '2019-01-01' as known,
                   coalesce(order_delivered_customer_date > order_estimated_delivery_date, false) as late
            from scored join placed using (order_id)
        ), shares as (select late, avg(bad) as p from judged where known group by late)
        select avg(-ln(if(bad = 1, p_bad, 1 - p_bad))), avg(-ln(if(bad = 1, p, 1 - p))), count(*)
        from judged join risk using (order_id) join shares using (late) where not known
        """
    ).first()
    assert n > 1000
    assert model <= 1.01 * rule
