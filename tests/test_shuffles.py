"""How often large tables are moved between tasks."""

import re

from stockyard.operators import analytics
from stockyard.operators.star import Star
from stockyard.schemas import RAW_SCHEMAS, RAW_TABLES, with_landing
from stockyard.sources.tables import RawZone


def _exchanges(df) -> list[str]:
    """The columns by which each shuffle of the plan deals rows out."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [re.sub(r"#\d+L?", "", keys) for keys in re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)]


def _star(spark) -> Star:
    return Star.from_zone(RawZone(*(spark.createDataFrame([], with_landing(RAW_SCHEMAS[t])) for t in RAW_TABLES)))


def test_order_lines_and_deliveries_move_once_to_meet(spark):
    moved = _exchanges(_star(spark).sales)
    assert [keys for keys in moved if "order_id" in keys] == ["order_id"]
    assert [keys for keys in moved if "delivery_id" in keys] == ["delivery_id"]


def test_cube_moves_no_orders_after_spreading_them_over_the_filters(spark):
    star = _star(spark)
    view = star.sales_view(keep=("order_id", "shipping_date", "delivery_status", "shipping_mode", "total_order_quantity", "total_sales",
                                 "category_name", "ship_year", "ship_quarter", "net_profit"))
    moved = _exchanges(analytics.dashboard_cube(view, star.delivery_dim))
    assert not [keys for keys in moved if "ship_year" in keys and "order_id" in keys]
    assert [keys for keys in moved if "ship_year" in keys] == ["filters, ship_year, ship_quarter, shipping_mode, category_name"]
