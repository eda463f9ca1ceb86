"""Cleaning raw sale records into the working table.

One ``select`` does all the row-level work (flatten, dates, prices,
quantities, customers, totals and flags), so cleaning is a single narrow,
code-generated stage with no shuffle. The only preset that needs more than one
row is ``batch``, whose date flag depends on whether any date of the whole
input is unparseable; that is a probe over the distinct date texts, run
first.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import (
    abs_quantity,
    coerce_price,
    is_negative,
    standardize_date,
)
from tillroll.schemas import (
    CHECKED,
    CLEAN_COLUMNS,
    SALES_COLUMNS,
    TEXT_LIMITS,
    CleaningRules,
    Thresholds,
)

# Smallest magnitudes that no longer fit the stored decimal(10,2) price and
# decimal(12,2) total after rounding half up to cents.
PRICE_LIMIT = Decimal("99999999.995")
TOTAL_LIMIT = Decimal("9999999999.995")

_PRODUCT_PARTS = [("id", "product_id"), ("name", "product_name"), ("category", "category"), ("price", "price")]


def flatten_product(raw: DataFrame) -> DataFrame:
    """Replace the nested ``product`` struct by four text columns in its place.

    A null product gives four nulls; every other column is kept as it is.
    """
    cols: list[Column] = []
    for name in raw.columns:
        if name == "product":
            cols.extend(F.col("product").getField(f).alias(a) for f, a in _PRODUCT_PARTS)
        else:
            cols.append(F.col(name))
    return raw.select(*cols)


def date_reformatted(date: Column, date_std: Column) -> Column:
    """True unless the date text equals the standard date written yyyy-MM-dd."""
    return F.coalesce(date != date_std.cast("string"), F.lit(True))


def suspicious(quantity: Column, price: Column, total: Column, t: Thresholds) -> Column:
    """Strict threshold tests on unrounded values; a null operand is false."""
    return (
        F.coalesce(quantity > F.lit(t.max_quantity), F.lit(False))
        | F.coalesce(price < F.lit(t.min_price).cast("decimal(18,6)"), F.lit(False))
        | F.coalesce(total > F.lit(t.max_total), F.lit(False))
    )


def any_unparseable_date(raw: DataFrame) -> bool:
    """Whether some row has a date text that cannot be standardised.

    Reads only the date column and parses each distinct text once (the
    distinct is combined map-side), then stops at the first bad text.
    """
    texts = raw.select("date").where(F.col("date").isNotNull()).distinct()
    return not texts.where(standardize_date(F.col("date")).isNull()).isEmpty()


def clean(
    raw: DataFrame,
    rules: CleaningRules = CHECKED,
    keep: Sequence[str] = (),
    any_unparseable: bool | None = None,
    day_first: bool = False,
) -> DataFrame:
    """Clean raw records under a preset; one output row per input row.

    ``keep`` names extra input columns (such as ``src_file`` and
    ``ingested_at``) to carry through after the cleaned columns.
    ``any_unparseable`` may be passed by a caller that already knows it; the
    ``batch`` preset computes it otherwise. ``day_first`` reads dates that could
    start with the month or the day as starting with the day.
    """
    raw_q = F.col("quantity")
    raw_customer = F.col("customer_id")
    date = F.col("date")

    quantity = abs_quantity(raw_q)
    price = coerce_price(F.col("product.price"))
    date_std = standardize_date(date, day_first)
    total = (raw_q if rules.signed_total else quantity) * price

    if rules.sentinel is None:
        customer = raw_customer
        missing = raw_customer.isNull()
    elif rules.fill_before_flag:
        customer = F.coalesce(raw_customer, F.lit(rules.sentinel))
        missing = F.lit(False)
    else:
        customer = F.coalesce(raw_customer, F.lit(rules.sentinel))
        missing = raw_customer.isNull()

    # Row-level values first; the flags that read them (date flag, suspicious
    # flag) follow in a second projection, so each value is computed once.
    stage = raw.select(
        F.col("transaction_id"),
        customer.alias("customer_id"),
        F.col("product.id").alias("product_id"),
        F.col("product.name").alias("product_name"),
        F.col("product.category").alias("category"),
        price.alias("price"),
        quantity.alias("quantity"),
        date,
        date_std.alias("date_std"),
        F.col("region"),
        total.alias("total_value"),
        missing.alias("has_missing_customer"),
        is_negative(raw_q).alias("had_negative_quantity"),
        *[F.col(k) for k in keep],
    )

    if rules.input_wide_dates:
        if any_unparseable is None:
            any_unparseable = any_unparseable_date(raw)
        if any_unparseable:
            date_flag = F.col("date").isNotNull() & F.col("date_std").isNull()
        else:
            date_flag = date_reformatted(F.col("date"), F.col("date_std"))
    else:
        date_flag = date_reformatted(F.col("date"), F.col("date_std"))

    out = [c for c in CLEAN_COLUMNS if c not in ("had_date_format_issue", "has_suspicious_values")]
    cols = [F.col(c) for c in out] + [date_flag.alias("had_date_format_issue")]
    if rules.suspicious:
        cols.append(
            suspicious(F.col("quantity"), F.col("price"), F.col("total_value"), rules.thresholds).alias(
                "has_suspicious_values"
            )
        )
    cols.extend(F.col(k) for k in keep)
    result = stage.select(*cols)
    order = (CLEAN_COLUMNS if rules.suspicious else SALES_COLUMNS) + list(keep)
    return result.select(*order)


def fill_customer(raw: DataFrame, sentinel: str = "Unknown") -> DataFrame:
    """Flag null customers and replace them by a sentinel id.

    Empty or blank text is a customer, not a missing one; values are not
    trimmed or case-folded.
    """
    c = F.col("customer_id")
    return raw.select(
        F.col("transaction_id"),
        F.coalesce(c, F.lit(sentinel)).alias("customer_id"),
        c.isNull().alias("has_missing_customer"),
    )


def _violation_tests() -> list[tuple[str, Column]]:
    """(column, test) for each stored limit, in the order rows report them.

    Text limits are counted in characters; money must fit its stored decimal
    after rounding half up to cents. Nulls never break a limit.
    """
    tests = [(name, F.char_length(F.col(name)) > F.lit(limit)) for name, limit in TEXT_LIMITS]
    # A value fits decimal(p,2) after rounding half up exactly when its
    # magnitude is below 10^(p-2) - 0.005.
    tests.append(("price", F.abs(F.col("price")) >= F.lit(PRICE_LIMIT)))
    tests.append(("total_value", F.abs(F.col("total_value")) >= F.lit(TOTAL_LIMIT)))
    return tests


def storable(cleaned: DataFrame) -> Column:
    """True when the row breaks no stored limit (a plain conjunction, so it
    stays inside generated code)."""
    ok = F.lit(True)
    for _, broken in _violation_tests():
        ok = ok & ~F.coalesce(broken, F.lit(False))
    return ok


def type_violations(cleaned: DataFrame) -> Column:
    """Array of the stored columns a row cannot be stored in, in column
    order; empty for a storable row. Column names hold no commas, so the
    names of the broken columns are joined and split again, which keeps the
    expression inside generated code."""
    names = F.concat_ws(",", *[F.when(broken, F.lit(name)) for name, broken in _violation_tests()])
    return F.when(names == "", F.array().cast("array<string>")).otherwise(F.split(names, ","))


def conform_violations(cleaned: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Rows of a cleaned table that break a stored limit, with the reasons in
    column order. Rows that break nothing are absent."""
    return cleaned.where(~storable(cleaned)).select(
        F.col("transaction_id"), type_violations(cleaned).alias("reasons"), *[F.col(k) for k in keep]
    )
