from decimal import Decimal

from pyspark.sql import functions as F

from rows import hand_raw
from tillroll.operators import reports
from tillroll.operators.clean import clean
from tillroll.schemas import BASIC, BATCH, CHECKED

D = Decimal


def as_map(df, k, v):
    return {r[k]: r[v] for r in df.collect()}


def test_sales_by_region_basic(spark):
    got = reports.sales_by_region(clean(hand_raw(spark), BASIC)).collect()
    assert [(r["region"], r["total_sales"]) for r in got] == [
        ("West", D("199998.00")), ("East", D("23985.00")), ("North", D("2194.94")), ("South", D("49.99")), (None, None)
    ]


def test_sales_by_region_positive_batch(spark):
    got = reports.sales_by_region_positive(clean(hand_raw(spark), BATCH)).collect()
    assert [(r["region"], r["total_sales"]) for r in got] == [
        ("East", D("23985.00")), ("North", D("2044.97")), ("South", D("49.99"))
    ]


def test_monthly_sales_basic(spark):
    assert as_map(reports.monthly_sales(clean(hand_raw(spark), BASIC)), "month", "monthly_sales") == {
        "2023-01": D("2149.95"), "2023-02": D("200047.99"), "2023-03": D("23985.00"), "2023-07": D("44.99")
    }


def test_region_month_sums_to_monthly(spark):
    cleaned = clean(hand_raw(spark), CHECKED)
    monthly = as_map(reports.monthly_sales(cleaned), "month", "monthly_sales")
    cross = reports.sales_by_region_month(cleaned).groupBy("month").agg(F.sum("total_sales").alias("s"))
    assert as_map(cross, "month", "s") == monthly


def catalog(spark):
    return spark.createDataFrame(
        [("P01", "Laptop", "Computers", D("999.99")), ("P04", "Keyboard", None, D("49.99")),
         ("P08", "USB Drive", "Storage", D("15.99")), ("P09", "Unsold", "Storage", D("1.00"))],
        "product_id string, product_name string, category string, price decimal(10,2)",
    )


def test_enrich_and_top_products(spark):
    cleaned = clean(hand_raw(spark), CHECKED)
    enriched = reports.enrich_fact_with_products(cleaned, catalog(spark))
    assert enriched.count() == 7
    top = reports.top_products(enriched, 2).collect()
    assert [(r["rank"], r["product_id"], r["total_sales"]) for r in top] == [
        (1, "P01", D("201997.98")), (2, "P08", D("23985.00"))
    ]


def test_top_products_tie_breaks_by_id(spark):
    rows = [("b", "n", D("10.00")), ("a", "n", D("10.00")), ("c", "n", D("5.00")), ("d", "n", None)]
    enriched = spark.createDataFrame(rows, "product_id string, product_name string, total_value decimal(12,2)")
    top = reports.top_products(enriched, 3).collect()
    assert [r["product_id"] for r in top] == ["a", "b", "c"]


def test_top_products_by_region_and_categories(spark):
    enriched = reports.enrich_fact_with_products(clean(hand_raw(spark), CHECKED), catalog(spark))
    per_region = reports.top_products_by_region(enriched, 1).collect()
    assert {(r["region"], r["product_id"]) for r in per_region} == {
        ("North", "P01"), ("South", "P04"), ("East", "P08"), ("West", "P01")
    }
    cats = reports.category_sales(enriched).collect()
    assert sum(r["total_sales"] for r in cats) == enriched.agg(F.sum("total_value")).first()[0]
    assert {r["category"] for r in cats} == {"Computers", None, "Storage"}


def test_approximations_are_close(spark):
    rows = [(f"T{i}", f"C{i % 997}", None, 1, "2023-01-01", "R" if i % 3 else "S") for i in range(20000)]
    raw = spark.createDataFrame(rows, hand_raw(spark).schema)
    exact = as_map(raw.groupBy("region").agg(F.countDistinct("customer_id").alias("n")), "region", "n")
    approx = as_map(reports.approx_distinct_customers_by_region(raw), "region", "n_customers_approx")
    for region, n in exact.items():
        assert abs(approx[region] - n) <= 0.05 * n


def test_quantiles_are_region_totals_with_close_rank(spark):
    rows = [(f"T{i}", "C", ("P", "n", "c", f"{1 + i % 501}.25"), 1, "2023-01-01", "R") for i in range(5000)]
    cleaned = clean(spark.createDataFrame(rows, hand_raw(spark).schema), CHECKED)
    q = reports.approx_sale_value_quantiles(cleaned).first()
    totals = sorted(r[0] for r in cleaned.select("total_value").collect())
    n = len(totals)
    for p, name in [(0.5, "q50"), (0.9, "q90"), (0.99, "q99")]:
        value = q[name]
        ranks = [i + 1 for i, t in enumerate(totals) if t == value]
        assert ranks and min(abs(r - p * n) for r in ranks) <= 0.01 * n
