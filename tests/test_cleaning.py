import datetime

from pyspark.sql import functions as F

from stockyard.functions import cleaning as C


def one_column(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], f"x {ddl}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_pad_id_pads_and_cuts(spark):
    got = one_column(spark, [42, 12345678901, -5, None], "bigint", C.pad_id)
    assert got == ["0000000042", "1234567890", "00000000-5", None]


def test_pad_id_of_text_and_doubles(spark):
    assert one_column(spark, [""], "string", C.pad_id) == ["0000000000"]
    assert one_column(spark, [42.0], "double", C.pad_id) == ["00000042.0"]


def test_sentence_case(spark):
    got = one_column(spark, ["aNN mARIE", "", None, " bob", "o'NEIL", "élodie", "ß"], "string", C.sentence_case)
    assert got == ["Ann marie", "", None, " bob", "O'neil", "Élodie", "SS"]


def test_parse_ship_date(spark):
    d = datetime.date
    values = ["2/3/18", "02/03/18", "2/29/00", "12/31/23", "1/2/95",
              "2/30/18", "2/3/8", "2/3/2018", "2/3/18 22:56", " 2/3/18", "2/3/18 ", "2021-12-31", "", "N/A", None]
    got = one_column(spark, values, "string", C.parse_ship_date)
    assert got == [d(2018, 2, 3), d(2018, 2, 3), d(2000, 2, 29), d(2023, 12, 31), d(2095, 1, 2)] + [None] * 10


def test_delivery_category_bands(spark):
    got = one_column(spark, [-1, 0, 2, 3, 5, 6, None], "int", C.delivery_category)
    assert got == ["Fast", "Fast", "Fast", "Standard", "Standard", "Slow", "Slow"]
    assert one_column(spark, [2.5], "double", C.delivery_category) == ["Slow"]


def test_order_size_bands(spark):
    got = one_column(spark, [0, 4, 5, 9, 10, 40], "bigint", C.order_size)
    assert got == ["Small Order", "Small Order", "Medium Order", "Medium Order", "Large Order", "Large Order"]
    assert one_column(spark, [9.5], "double", C.order_size) == ["Small Order"]


def test_labels_match_exactly(spark):
    assert one_column(spark, ["Corporate", "Consumer", "corporate", "Corporate ", None, "Home Office"], "string",
                      C.customer_category) == ["High Value", "Regular Value", "Low Value", "Low Value", "Low Value",
                                               "Low Value"]
    assert one_column(spark, ["Electronics", "electronics", "Electronics ", None], "string",
                      C.product_priority) == ["High Priority"] + ["Regular Priority"] * 3


def test_is_late_never_null(spark):
    assert one_column(spark, [1, 0, None, 2], "bigint", C.is_late) == [True, False, False, False]


def test_shipping_mode_defaults_unknown(spark):
    assert one_column(spark, ["FIRST CLASS", "standard class", None, "Same Day "], "string",
                      C.shipping_mode) == ["First class", "Standard class", "Unknown", "Same day "]


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(datetime.datetime(2022, 1, 1, 23, 30),)], "t timestamp")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = df.select(C.utc_date("t")).collect()[0][0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == datetime.date(2022, 1, 1)
