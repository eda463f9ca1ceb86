"""Sales reports over cleaned rows.

Row totals are rounded half up to cents before summing (a total that does not
fit decimal(12,2) counts as null), so sums are decimal(22,2). Aggregations use
Spark's partial aggregation; joins attach the product dimension, and Spark
chooses how.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import standardize_date
from tillroll.functions.numbers import to_cents
from tillroll.schemas import SUM_TOTAL


def _row_total() -> F.Column:
    return to_cents(F.col("total_value"))


def _sum_total(c: F.Column, name: str) -> F.Column:
    return F.sum(c).cast(SUM_TOTAL).alias(name)


def sales_by_region(cleaned: DataFrame) -> DataFrame:
    """Total sales per region (exact text, null as a group), largest first."""
    return (
        cleaned.groupBy("region")
        .agg(_sum_total(_row_total(), "total_sales"))
        .orderBy(F.desc_nulls_last("total_sales"), F.asc_nulls_last("region"))
    )


def positive_sales(cleaned: DataFrame) -> DataFrame:
    """(region, total_value) of the rows whose total, rounded to cents, is
    above zero; zero, negative and null totals are dropped."""
    return cleaned.select("region", _row_total().alias("total_value")).where(F.col("total_value") > 0)


def sales_by_region_positive(cleaned: DataFrame) -> DataFrame:
    """Regional sales over rows whose rounded total is above zero."""
    positive = positive_sales(cleaned).withColumnRenamed("total_value", "t")
    return (
        positive.groupBy("region")
        .agg(_sum_total(F.col("t"), "total_sales"))
        .orderBy(F.desc_nulls_last("total_sales"), F.asc_nulls_last("region"))
    )


def _by_month(cleaned: DataFrame, keys: list[str], name: str, from_text: bool = True) -> DataFrame:
    """Sum of row totals per ``keys`` and sale month, undated rows left out.

    With ``from_text`` (cleaned rows, whose standard date derives from the
    date text), totals are first summed per (keys, date text), combined
    map-side, and each distinct text is standardised once rather than every
    row. Otherwise the stored ``date_std`` column is used.

    Undated rows form the null month, dropped after the last aggregation by a
    count of dated rows: a condition on an aggregate is not pushed below it,
    so the date expression is never evaluated per row in a filter.
    """
    if from_text:
        per_text = cleaned.groupBy(*keys, "date").agg(F.sum(_row_total()).alias("_t"))
        months = per_text.select(
            *keys, F.date_format(standardize_date(F.col("date")), "yyyy-MM").alias("month"), "_t"
        )
    else:
        months = cleaned.select(*keys, F.date_format("date_std", "yyyy-MM").alias("month"), _row_total().alias("_t"))
    return (
        months.groupBy(*keys, "month")
        .agg(_sum_total(F.col("_t"), name), F.count("month").alias("_dated"))
        .where(F.col("_dated") > 0)
        .drop("_dated")
    )


def monthly_sales(cleaned: DataFrame, from_text: bool = True) -> DataFrame:
    """Total sales per yyyy-MM of the sale date, in month order.

    ``from_text=False`` reads a stored ``date_std`` instead of standardising
    the date text.
    """
    return _by_month(cleaned, [], "monthly_sales", from_text).orderBy("month")


def sales_by_region_month(cleaned: DataFrame, from_text: bool = True) -> DataFrame:
    """Total sales per (region, month of sale)."""
    return _by_month(cleaned, ["region"], "total_sales", from_text)


def monthly_sales_by_date_order(cleaned: DataFrame) -> DataFrame:
    """Monthly sales with dates such as 03/04/2023 read month-first and day-first.

    ``rows_out`` and ``rows_in`` count the rows that only the first or only the
    second reading puts in the month. Totals are summed per date text, so each
    text is read once both ways.
    """
    per_text = cleaned.groupBy("date").agg(F.sum(_row_total()).alias("t"), F.count(F.lit(1)).alias("n"))
    # One reading at a time: the code of both would be too long to compile.
    first, second = (per_text.select("date", "t", "n", F.date_format(standardize_date(F.col("date"), order), "yyyy-MM").alias("month"), F.lit(order).alias("day_first")) for order in (False, True))
    months = [F.max(F.when(F.col("day_first") == order, F.col("month"))).alias(name) for name, order in (("first", False), ("second", True))]
    read = first.unionByName(second).groupBy("date", "t", "n").agg(*months).where(F.col("first").isNotNull())
    moved = F.when(F.col("first") != F.col("second"), F.col("n")).otherwise(0)
    nothing, none = F.lit(None).cast("decimal(22,2)"), F.lit(0).cast("bigint")

    def side(month: str, *values) -> F.Column:
        return F.struct(F.col(month).alias("month"), *[v.alias(a) for v, a in zip(values, ("t1", "t2", "out", "into"), strict=True)])

    sides = F.array(side("first", F.col("t"), nothing, moved, none), side("second", nothing, F.col("t"), none, moved))
    return (
        read.select(F.inline(sides))
        .groupBy("month")
        .agg(_sum_total(F.col("t1"), "month_first_sales"), _sum_total(F.col("t2"), "day_first_sales"), F.sum("out").alias("rows_out"), F.sum("into").alias("rows_in"))
    )


def customer_sales(cleaned: DataFrame) -> DataFrame:
    """Sales, units, total and first and last month of sale per customer."""
    return cleaned.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_sales"),
        F.sum("quantity").alias("units"),
        _sum_total(_row_total(), "total_sales"),
        F.date_format(F.min("date_std"), "yyyy-MM").alias("first_month"),
        F.date_format(F.max("date_std"), "yyyy-MM").alias("last_month"),
    )


def sales_cube(cleaned: DataFrame, products: DataFrame) -> DataFrame:
    """Sales, units, rows and distinct customers by region, category and month,
    with every subtotal; ``by_*`` tell which of the three a row is for.

    Rows are first summed per combination and customer, and the eight groupings
    read those sums. Each grouping has tasks of its own, so that none has to hold
    the customers of all eight.
    """
    categories = products.select("product_id", F.col("category").alias("listed"))
    sales = cleaned.join(categories, "product_id", "left").select(
        "region",
        F.col("listed").alias("category"),
        F.date_format("date_std", "yyyy-MM").alias("month"),
        F.when(~F.col("has_missing_customer"), F.col("customer_id")).alias("customer"),
        _row_total().alias("t"),
        "quantity",
    )
    levels = ["region", "category", "month"]
    sums = sales.groupBy(*levels, "customer").agg(F.sum("t").alias("t"), F.sum("quantity").alias("units"), F.count(F.lit(1)).alias("n"))

    def grouped(by: tuple[str, ...]) -> DataFrame:
        # A constant groups all rows, and no rows into no group.
        totals = sums.groupBy(*by, F.lit(0).alias("all")).agg(
            _sum_total(F.col("t"), "total_sales"),
            F.sum("units").alias("units"),
            F.sum("n").alias("n_sales"),
            F.count_distinct("customer").alias("n_customers"),
        )
        names = [F.col(c) if c in by else F.lit(None).cast("string").alias(c) for c in levels]
        return totals.select(*[F.lit(c in by).alias(f"by_{c}") for c in levels], *names, "total_sales", "units", "n_sales", "n_customers")

    return reduce(DataFrame.unionByName, [grouped(by) for n in range(len(levels), -1, -1) for by in combinations(levels, n)])


def enrich_fact_with_products(cleaned: DataFrame, products: DataFrame) -> DataFrame:
    """Each sale with its catalogue attributes; unknown or null ids drop out."""
    catalog = products.select(
        "product_id", "product_name", "category", F.col("price").alias("list_price")
    )
    sales = cleaned.select(
        "transaction_id", "product_id", "quantity", "date_std", "region", _row_total().alias("total_value")
    )
    joined = sales.join(catalog, "product_id")
    return joined.select(
        "transaction_id",
        "product_id",
        "product_name",
        "category",
        "list_price",
        "quantity",
        "date_std",
        "region",
        "total_value",
    )


def _ranking():
    return [F.desc_nulls_last("total_sales"), F.asc("product_id")]


def top_products(enriched: DataFrame, n: int = 5) -> DataFrame:
    """The n products with the largest sales; ties by product id."""
    per_product = enriched.groupBy("product_id", "product_name").agg(
        _sum_total(F.col("total_value"), "total_sales")
    )
    top = per_product.orderBy(*_ranking()).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*_ranking())).cast("int").alias("rank"),
        "product_id",
        "product_name",
        "total_sales",
    ).orderBy("rank")


def top_products_by_region(enriched: DataFrame, n: int = 5) -> DataFrame:
    """The n best-selling products within each region.

    The window runs over (region, product) totals, not raw rows, and Spark's
    window group limit trims each task to n candidates before the shuffle.
    """
    per = enriched.groupBy("region", "product_id", "product_name").agg(
        _sum_total(F.col("total_value"), "total_sales")
    )
    w = Window.partitionBy("region").orderBy(*_ranking())
    return (
        per.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= n)
        .select("region", "rank", "product_id", "product_name", "total_sales")
    )


def category_sales(enriched: DataFrame) -> DataFrame:
    """Sales, units and sale count per catalogue category."""
    return enriched.groupBy("category").agg(
        _sum_total(F.col("total_value"), "total_sales"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.count(F.lit(1)).alias("n_sales"),
    )


def run_reports(cleaned: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """The batch load's three reports as one long (report, item, label, amount)."""
    regional = sales_by_region_positive(cleaned).select(
        F.lit(1).alias("_r"),
        F.lit("sales_by_region_positive").alias("report"),
        F.col("region").alias("item"),
        F.lit(None).cast("string").alias("label"),
        F.col("total_sales").alias("amount"),
    )
    top = top_products(enrich_fact_with_products(cleaned, products), n).select(
        F.lit(2).alias("_r"),
        F.lit("top_products").alias("report"),
        F.col("product_id").alias("item"),
        F.col("product_name").alias("label"),
        F.col("total_sales").alias("amount"),
    )
    monthly = monthly_sales(cleaned).select(
        F.lit(3).alias("_r"),
        F.lit("monthly_sales").alias("report"),
        F.col("month").alias("item"),
        F.lit(None).cast("string").alias("label"),
        F.col("monthly_sales").alias("amount"),
    )
    both = regional.unionByName(top).unionByName(monthly)
    return both.orderBy(
        "_r",
        F.when(F.col("_r") == 3, F.col("item")),
        F.desc_nulls_last("amount"),
        F.asc_nulls_last("item"),
    ).drop("_r")


def approx_distinct_customers_by_region(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and a HyperLogLog++ estimate of distinct customers per region."""
    return raw.groupBy("region").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("customer_id", rsd).alias("n_customers_approx"),
    )


def approx_sale_value_quantiles(cleaned: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 0.5, 0.9 and 0.99 quantiles of rounded totals per region."""
    t = _row_total()
    q = F.percentile_approx(t, [0.5, 0.9, 0.99], accuracy)
    return (
        cleaned.groupBy("region")
        .agg(F.count(t).alias("n_totals"), q.alias("q"))
        .where(F.col("n_totals") > 0)
        .select("region", "n_totals", F.col("q")[0].alias("q50"), F.col("q")[1].alias("q90"), F.col("q")[2].alias("q99"))
    )
