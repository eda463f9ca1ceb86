"""The eight data-quality checks and the reports built on them.

Checks never remove rows. Seven of them are row-level predicates; the eighth,
repeated transaction ids, needs a grouping by id. The counts come from two
aggregations: the row-level ones are combined per date text (so each distinct
date text is standardised once), and duplicates from a grouping that shuffles
only (id, count). Both combine map-side first, so a hot id or date costs one
row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import date_pattern, has_time_part, standardize_date
from tillroll.functions.dates import first_pass_date, repaired_text, slash_readings
from tillroll.operators.dedup import record_digest
from tillroll.schemas import QUALITY_ISSUES, Thresholds

# Row-level checks (all but duplicate ids), by issue name.
ROW_ISSUES = [i for i in QUALITY_ISSUES if i != "duplicate_transactions"]


def issue_predicates() -> dict[str, Column]:
    """Never-null predicate of each row-level check over a cleaned table."""
    price = F.col("price")
    return {
        "missing_customer": F.col("has_missing_customer"),
        "negative_quantities": F.col("had_negative_quantity"),
        "missing_product_info": F.col("product_id").isNull()
        | F.col("product_name").isNull()
        | price.isNull(),
        "invalid_prices": price.isNull() | (price <= 0),
        "date_issues": F.col("date").isNotNull() & F.col("date_std").isNull(),
        "missing_transaction_ids": F.col("transaction_id").isNull(),
        "suspicious_values": F.col("has_suspicious_values"),
    }


def _stack_counts(wide: DataFrame) -> DataFrame:
    """One row of eight count columns → eight (check_order, issue, n) rows."""
    args = ", ".join(f"{i + 1}, '{name}', {name}" for i, name in enumerate(QUALITY_ISSUES))
    return wide.select(F.expr(f"stack({len(QUALITY_ISSUES)}, {args}) as (check_order, issue, n)")).select(
        F.col("check_order").cast("int"), "issue", F.col("n").cast("bigint")
    )


# Row-level checks that do not depend on the standard date.
_DATELESS = [i for i in ROW_ISSUES if i != "date_issues"]


def _row_level_counts(cleaned: DataFrame, keys: list[str]) -> DataFrame:
    """The seven row-level counts (and rows) per ``keys``.

    Rows are first combined per (keys, date text), map-side; the date is then
    standardised once per distinct text instead of once per row, and the
    counts are summed per ``keys``. ``cleaned`` may be a lazy cleaning plan:
    its per-row date parsing is pruned because only the text is read here.
    """
    preds = issue_predicates()
    per_text = cleaned.groupBy(*keys, "date").agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(preds[n]).alias(n) for n in _DATELESS]
    )
    bad_date = F.col("date").isNotNull() & standardize_date(F.col("date")).isNull()
    dated = per_text.withColumn("date_issues", F.when(bad_date, F.col("rows")).otherwise(F.lit(0)))
    return dated.groupBy(*keys).agg(
        F.sum("rows").alias("n_rows"), *[F.sum(n).cast("bigint").alias(n) for n in ROW_ISSUES]
    )


def duplicate_rows(cleaned: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose transaction id (null as one value) repeats, per ``keys``.

    Only (keys, id, count) is shuffled, after map-side combining.
    """
    per_id = cleaned.groupBy(*keys, "transaction_id").agg(F.count(F.lit(1)).alias("n"))
    return per_id.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("bigint").alias("duplicate_transactions")
    )


def quality_check_counts(cleaned: DataFrame) -> DataFrame:
    """Rows failing each check, eight rows in check order, zeros included."""
    rows = _row_level_counts(cleaned, []).select(
        *[F.coalesce(F.col(n), F.lit(0)).alias(n) for n in ROW_ISSUES]
    )
    dups = duplicate_rows(cleaned, [])
    counts = _stack_counts(
        rows.select(*[F.col(n) for n in ROW_ISSUES], F.lit(None).cast("bigint").alias("duplicate_transactions"))
    ).where(F.col("issue") != "duplicate_transactions")
    dup_row = dups.select(
        F.lit(3).alias("check_order"), F.lit("duplicate_transactions").alias("issue"), F.col("duplicate_transactions").alias("n")
    )
    return counts.unionByName(dup_row).orderBy("check_order")


def quality_summary(counts: DataFrame) -> DataFrame:
    """Only the checks that found problems, with readable labels."""
    return (
        counts.where(F.col("n") > 0)
        .select("check_order", "issue", F.initcap(F.regexp_replace("issue", "_", " ")).alias("label"), "n")
        .orderBy("check_order")
    )


def quality_counts_by_source_file(cleaned: DataFrame) -> DataFrame:
    """Check counts per inbound file; duplicates are counted within a file."""
    rows = _row_level_counts(cleaned, ["src_file"])
    dups = duplicate_rows(cleaned, ["src_file"])
    joined = rows.join(dups, "src_file", "left")
    return joined.select(
        "src_file",
        F.col("n_rows").cast("bigint").alias("n_rows"),
        *[
            F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n)
            for n in QUALITY_ISSUES
        ],
    )


def quality_issue_rows(cleaned: DataFrame) -> DataFrame:
    """One row per (input row, row-level issue it has); clean rows are absent."""
    preds = issue_predicates()
    issues = F.filter(F.array(*[F.when(preds[n], F.lit(n)) for n in ROW_ISSUES]), lambda x: x.isNotNull())
    return cleaned.select("transaction_id", "src_file", "ingested_at", F.explode(issues).alias("issue"))


def list_duplicate_ids(raw: DataFrame) -> DataFrame:
    """Transaction ids on two or more rows, with rows and distinct records.

    Two-level aggregation: first per (id, record), which collapses replays
    map-side, then per id. Tasks hold the digests of records, not their texts.
    """
    per_record = raw.groupBy("transaction_id", record_digest().alias("record")).agg(F.count(F.lit(1)).alias("rows"))
    return (
        per_record.groupBy("transaction_id")
        .agg(F.sum("rows").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_rows") > 1)
    )


def unparseable_date_values(raw: DataFrame) -> DataFrame:
    """Distinct non-null date texts that cannot be standardised, with counts.

    Texts are counted first and parsed once each.
    """
    per_text = raw.where(F.col("date").isNotNull()).groupBy("date").agg(F.count(F.lit(1)).alias("n_rows"))
    return per_text.where(standardize_date(F.col("date")).isNull())


def suspicious_sales(cleaned: DataFrame, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Suspicious rows with the thresholds each one crosses."""
    t = thresholds
    flags = cleaned.select(
        "transaction_id",
        "quantity",
        "price",
        "total_value",
        F.coalesce(F.col("quantity") > t.max_quantity, F.lit(False)).alias("high_quantity"),
        F.coalesce(F.col("price") < F.lit(t.min_price).cast("decimal(18,6)"), F.lit(False)).alias("low_price"),
        F.coalesce(F.col("total_value") > t.max_total, F.lit(False)).alias("high_total"),
    )
    return flags.where(F.col("high_quantity") | F.col("low_price") | F.col("high_total"))


def raw_defect_profile(raw: DataFrame) -> DataFrame:
    """Counts of the defects the dataset expansion injects, in one row."""
    return raw.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("customer_id").isNull()).alias("null_customers"),
        F.count_if(F.col("quantity") < 0).alias("negative_quantities"),
        F.count_if(~F.coalesce(F.col("date").contains("Z"), F.lit(False))).alias("dates_without_z"),
        F.count_if(F.col("product").isNotNull()).alias("with_product"),
    )


def date_format_breakdown(raw: DataFrame) -> DataFrame:
    """How often each date format arrives, by the pattern that accepts it.

    Texts are counted first; each distinct text is classified once.
    """
    d = F.col("date")
    per_text = raw.groupBy("date").agg(F.count(F.lit(1)).alias("rows"))
    return (
        per_text.select(date_pattern(d).alias("pattern"), has_time_part(d).alias("has_time"), "rows")
        .groupBy("pattern", "has_time")
        .agg(F.sum("rows").alias("n_rows"))
    )


def ambiguous_date_rows(raw: DataFrame) -> DataFrame:
    """Slash dates that read differently month-first and day-first."""
    per_text = raw.where(F.col("date").contains("/")).groupBy("date").agg(F.count(F.lit(1)).alias("n_rows"))
    month_first, day_first = slash_readings(F.col("date"))
    return (
        per_text.select("date", month_first.alias("month_first"), day_first.alias("day_first"), "n_rows")
        .where(F.col("month_first").isNotNull() & F.col("day_first").isNotNull())
        .where(F.col("month_first") != F.col("day_first"))
    )


def repaired_date_values(raw: DataFrame) -> DataFrame:
    """Distinct date texts that only the repair pass can standardise, with the
    repaired text, the date it gives and how many rows carry the text."""
    per_text = raw.where(F.col("date").isNotNull()).groupBy("date").agg(F.count(F.lit(1)).alias("n_rows"))
    d = F.col("date")
    return per_text.where(first_pass_date(d).isNull()).select(
        "date", repaired_text(d).alias("repaired"), standardize_date(d).alias("date_std"), "n_rows"
    ).where(F.col("date_std").isNotNull())
