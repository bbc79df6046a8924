"""Loading the warehouse from CSV files of which some rows are malformed."""

import datetime
import os

import pytest

from stockyard.operators.history import sales_as_of_ship_date

LANDED = "{},2021-03-01T00:00:00.000000Z"
FILES = {  # made-up rows; the last of each file, and one in between, are malformed
    "raw_orders": ("order_id,order_customer_id,order_product_id,order_quantity,discount_percentage,discount_rate,profit_ratio,payment_type,order_status,product_price",
                   ["1,7,3,2,10.00,0.1000,0.2500,DEBIT,COMPLETE,9.99", "n/a,7,3,2,10.00,0.1000,0.2500,DEBIT,COMPLETE,9.99", "2,7,3,1,,,,,,5.00", "3,7"]),
    "raw_customers": ("customer_id,customer_fname,customer_lname,customer_segment,customer_city,customer_state,customer_county,customer_zipcode",
                      ['7,"ann\nmarie","O""Neil, jr",Consumer,"Port\r\nTown",,"x,y",00501', "8,a,b,c,d,e,f,g,h"]),
    "raw_products": ("product_id,product_name,department_id,department_name,category_id,category_name", ['3,"5"" pipe,\n\nsteel",1,Tools,2,Pipes', '3,"5"" pipe",one,Tools,2,Pipes']),
    "raw_deliveries": ("order_id,shipping_days,delivery_status,late_delivery_risk,shipping_date,shipping_mode",
                       ["1,2,Late delivery,1,3/4/21,First Class", "2,1,Advance shipping,0,3/5/21,Same Day", "1,two,Late delivery,1,3/4/21,First Class"]),
}


@pytest.fixture
def landing(scratch):
    for table, (header, rows) in FILES.items():
        os.makedirs(f"{scratch}/csv/{table}/day1")
        name = f"{table}-1.csv"
        lines = [f"{header},source_file,landed_at", *(f"{row},{LANDED.format(name)}" for row in rows)]
        with open(f"{scratch}/csv/{table}/day1/{name}", "w", newline="") as file:
            file.write("\n".join(lines) + "\n")
    return f"{scratch}/csv"


def test_sales_keep_the_segment_of_their_ship_date(spark):
    """A customer who moved from Consumer to Corporate on 1 February, worked out by hand."""
    day = lambda m, d: datetime.datetime(2021, m, d, 12, tzinfo=datetime.timezone.utc)
    order = lambda i, customer=7: (i, customer, 3, 1, None, None, None, "DEBIT", "COMPLETE", None)
    orders = spark.createDataFrame([order(i) for i in (1, 1, 2, 3, 4)] + [order(5, 99)], "order_id long, order_customer_id long, order_product_id long, "
        "order_quantity int, discount_percentage decimal(5,2), discount_rate decimal(5,4), profit_ratio decimal(5,4), payment_type string, order_status string, product_price decimal(9,2)")
    person = lambda segment, when: (7, "a", "b", segment, "c", "s", "u", "1", when)
    customers = spark.createDataFrame([person("Consumer", day(1, 10)), person("Consumer", day(1, 20)), person("Corporate", day(2, 1))],
        "customer_id long, customer_fname string, customer_lname string, customer_segment string, customer_city string, customer_state string, customer_county string, customer_zipcode string, landed_at timestamp")
    sent = lambda i, date, when: (i, 1, "Late delivery", 1, date, "Same Day", when)
    deliveries = spark.createDataFrame([sent(1, "1/1/21", day(3, 1)), sent(2, "3/3/21", day(3, 1)), sent(2, "2/1/21", day(3, 2)), sent(3, "2/2/21", day(3, 1)), sent(5, "2/2/21", day(3, 1))],
        "order_id long, shipping_days int, delivery_status string, late_delivery_risk long, shipping_date string, shipping_mode string, landed_at timestamp")
    got = {r.order_id: (r.customer_segment, r.valid_from and r.valid_from.astimezone(datetime.timezone.utc)) for r in sales_as_of_ship_date(orders, customers, deliveries).collect()}
    assert got == {1: ("Consumer", day(1, 10)), 2: ("Consumer", day(1, 10)), 3: ("Corporate", day(2, 1)), 4: ("Corporate", day(2, 1)), 5: (None, None)}
