import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from rows import HAND_ROWS, hand_raw
from tillroll.functions import abs_quantity, coerce_price
from tillroll.operators.clean import clean, conform_violations, fill_customer, flatten_product
from tillroll.schemas import BASIC, BATCH, CHECKED, CLEAN_COLUMNS, RAW_RECORD, SALES_COLUMNS


def by_position(df, col):
    return [r[col] for r in df.collect()]


def test_row_count_and_columns(spark):
    raw = hand_raw(spark)
    assert clean(raw, CHECKED).columns == CLEAN_COLUMNS
    assert clean(raw, BATCH).columns == CLEAN_COLUMNS
    assert clean(raw, BASIC).columns == SALES_COLUMNS
    for rules in (BASIC, BATCH, CHECKED):
        assert clean(raw, rules).count() == len(HAND_ROWS)


def test_standard_dates(spark):
    got = by_position(clean(hand_raw(spark), CHECKED), "date_std")
    d = dt.date
    assert got == [
        d(2023, 1, 15), d(2023, 2, 1), d(2023, 1, 15), d(2023, 3, 4), d(2023, 2, 20),
        d(2023, 3, 5), None, None, d(2023, 7, 22), d(2023, 7, 22),
    ]


def test_totals_basic_and_batch(spark):
    cents = lambda v: None if v is None else v.quantize(Decimal("0.01"))
    basic = [cents(v) for v in by_position(clean(hand_raw(spark), BASIC), "total_value")]
    batch = [cents(v) for v in by_position(clean(hand_raw(spark), BATCH), "total_value")]
    D = Decimal
    assert basic == [D("1999.98"), D("49.99"), D("149.97"), D("23985.00"), D("199998.00"), None, D("0.00"), None, D("44.99"), D("0.00")]
    assert batch == [D("1999.98"), D("49.99"), D("-149.97"), D("23985.00"), D("-199998.00"), None, D("0.00"), None, D("44.99"), D("0.00")]


def test_customers_by_preset(spark):
    raw = hand_raw(spark)
    assert by_position(clean(raw, BASIC), "customer_id")[1] is None
    assert by_position(clean(raw, CHECKED), "customer_id")[1] == "Unknown"
    assert by_position(clean(raw, BATCH), "customer_id")[1] == "GUEST"
    assert by_position(clean(raw, CHECKED), "has_missing_customer")[1] is True
    assert not any(by_position(clean(raw, BATCH), "has_missing_customer"))


def test_date_flag_by_preset(spark):
    raw = hand_raw(spark)
    checked = by_position(clean(raw, CHECKED), "had_date_format_issue")
    assert [i for i, f in enumerate(checked) if not f] == [1, 5]
    batch = by_position(clean(raw, BATCH), "had_date_format_issue")
    assert [i for i, f in enumerate(batch) if f] == [7]


def test_batch_date_flag_without_unparseable_dates(spark):
    rows = [r for r in HAND_ROWS if r[4] != "not a date"]
    raw = spark.createDataFrame(rows, RAW_RECORD)
    assert by_position(clean(raw, BATCH), "had_date_format_issue") == by_position(
        clean(raw, CHECKED), "had_date_format_issue"
    )


def test_suspicious_by_preset(spark):
    raw = hand_raw(spark)
    assert [i for i, f in enumerate(by_position(clean(raw, CHECKED), "has_suspicious_values")) if f] == [3, 4, 6]
    assert [i for i, f in enumerate(by_position(clean(raw, BATCH), "has_suspicious_values")) if f] == [3, 6]


def test_thresholds_are_strict(spark):
    # Values exactly on each threshold are not suspicious; just above are.
    rows = [
        ("A", "C1", ("P1", "n", "c", "0.01"), 1000, "2023-01-01", "R"),
        ("B", "C1", ("P1", "n", "c", "100.00"), 1000, "2023-01-01", "R"),
        ("C", "C1", ("P1", "n", "c", "0.0099999"), 1001, "2023-01-01", "R"),
        ("D", "C1", ("P1", "n", "c", "100.01"), 1000, "2023-01-01", "R"),
    ]
    got = by_position(clean(spark.createDataFrame(rows, RAW_RECORD), CHECKED), "has_suspicious_values")
    assert got == [False, False, True, True]


def test_price_coercion(spark):
    texts = [" 49.99 ", "49.990", "1e3", "NaN", "n/a", "", "1,299.99", "$19.99", "-5.00", "0.005", "Infinity",
             "1e12", "0.0000005", None]
    df = spark.createDataFrame([(t,) for t in texts], "p string")
    got = [r[0] for r in df.select(coerce_price(F.col("p"))).collect()]
    D = Decimal
    assert got == [D("49.99"), D("49.99"), D("1000"), None, None, None, None, None, D("-5"), D("0.005"), None,
                   None, D("0.000001"), None]


def test_abs_quantity_smallest_int(spark):
    df = spark.createDataFrame([(-2147483648,), (-3,), (0,), (None,), (2147483647,)], "q int")
    assert [r[0] for r in df.select(abs_quantity(F.col("q"))).collect()] == [None, 3, 0, None, 2147483647]


def test_flatten_keeps_rows_and_other_columns(spark):
    raw = hand_raw(spark)
    flat = flatten_product(raw)
    assert flat.columns == ["transaction_id", "customer_id", "product_id", "product_name", "category", "price",
                            "quantity", "date", "region"]
    rows = flat.collect()
    assert len(rows) == len(HAND_ROWS)
    assert rows[7]["product_id"] is None and rows[7]["price"] is None
    assert rows[5]["price"] == "n/a"


def test_fill_customer_keeps_blank_text(spark):
    rows = [("T1", None), ("T2", ""), ("T3", " "), ("T4", "Unknown")]
    df = spark.createDataFrame(rows, "transaction_id string, customer_id string")
    got = [tuple(r) for r in fill_customer(df).collect()]
    assert got == [("T1", "Unknown", True), ("T2", "", False), ("T3", " ", False), ("T4", "Unknown", False)]


def test_conform_violations(spark):
    rows = [
        ("T" * 51, "C1", ("P1", "n" * 151, "c", "1.00"), 1, "2023-01-01", "R"),
        ("T2", "C1", ("P1", "n", "c", "99999999999.00"), 1, "2023-01-01", "R"),
        ("T3", "C1", ("P1", "n", "c", "99999999.99"), 100000, "2023-01-01", "R"),
        ("T4", None, None, None, None, None),
    ]
    out = conform_violations(clean(spark.createDataFrame(rows, RAW_RECORD), CHECKED)).collect()
    assert [list(r["reasons"]) for r in out] == [["transaction_id", "product_name"], ["price", "total_value"], ["total_value"]]
