"""No feature of the training matrix depends on data of its row's date or later."""

from __future__ import annotations

from pyspark.sql import functions as F

from basketrank.operators import matrix
from basketrank.sources.tables import Tables
from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import data_root


def test_later_data_changes_no_feature(spark):
    t = Tables(spark, data_root("sf0.001"))
    busiest = t.rail_impressions.groupBy("order_date").count().orderBy(F.desc("count"), "order_date").first()
    rows = matrix.rail_rows(t.rail_impressions).filter(F.col("order_date") == busiest["order_date"])
    earlier = F.col("order_date") < busiest["order_date"]

    def features(orders, rail):
        stats = matrix.fit_stats(t.diners, t.restaurants, t.menu_items, orders, t.order_lines, rail)
        return rows_of_spark(matrix.assemble(rows, stats))
    whole = features(t.food_orders, t.rail_impressions)
    assert whole and len({r[8:] for r in whole}) > 1
    assert_same_rows(whole, features(t.food_orders.filter(earlier), t.rail_impressions.filter(earlier)))
