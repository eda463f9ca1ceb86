"""Shared inputs of the jobs: stored tables and their cleaned forms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.clean import any_unparseable_date, clean
from tillroll.schemas import BASIC, BATCH, CHECKED, LANDING_FIELDS
from tillroll.sources.tables import read_table, spread


def raw_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw nested sale records as landed (``txn_raw``)."""
    return read_table(spark, base_dir, "txn_raw")


def landing_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw JSON lines of the second inbound feed (``txn_landing``)."""
    return read_table(spark, base_dir, "txn_landing")


def stored_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact rows stored by an earlier load (``txn_loaded``)."""
    return read_table(spark, base_dir, "txn_loaded")


def product_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored product dimension (``product_catalog``)."""
    return read_table(spark, base_dir, "product_catalog")


def sample_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The small sample dataset that expansion grows (``txn_sample``)."""
    return read_table(spark, base_dir, "txn_sample")


def _rows(raw: DataFrame, per_row: bool) -> DataFrame:
    return spread(raw) if per_row else raw


def checked_sales(spark: SparkSession, base_dir: str, keep=LANDING_FIELDS, per_row: bool = False) -> DataFrame:
    """``txn_raw`` cleaned with the default (checked) preset.

    ``per_row`` marks a job that keeps or writes every cleaned row; its input
    is then spread over the cluster (see :func:`spread`).
    """
    return clean(_rows(raw_sales(spark, base_dir), per_row), CHECKED, keep=keep)


def basic_sales(spark: SparkSession, base_dir: str, keep=(), per_row: bool = False) -> DataFrame:
    """``txn_raw`` cleaned the way the basic load does."""
    return clean(_rows(raw_sales(spark, base_dir), per_row), BASIC, keep=keep)


def batch_sales(spark: SparkSession, base_dir: str, keep=(), per_row: bool = False, date_flag: bool = True) -> DataFrame:
    """``txn_raw`` cleaned the way the batch load does.

    A job that does not read ``had_date_format_issue`` passes
    ``date_flag=False``: only that column needs a pass over all dates first.
    """
    raw = raw_sales(spark, base_dir)
    return clean(_rows(raw, per_row), BATCH, keep=keep, any_unparseable=date_flag and any_unparseable_date(raw))


# --- DuckDB SQL stating the cleaned tables, used by tests as a second opinion.
# Each standard-date pattern as (DuckDB format, shape the whole text must have).
SQL_DATE_PATTERNS = [
    ("%Y-%m-%d", r"^\d{4}-\d{1,2}-\d{1,2}$"),
    ("%m/%d/%Y", r"^\d{1,2}/\d{1,2}/\d{4}$"),
    ("%d/%m/%Y", r"^\d{1,2}/\d{1,2}/\d{4}$"),
    ("%Y %m %d", r"^\d{4} \d{1,2} \d{1,2}$"),
    ("%Y/%m/%d", r"^\d{4}/\d{1,2}/\d{1,2}$"),
    ("%m-%d-%Y", r"^\d{1,2}-\d{1,2}-\d{4}$"),
    ("%d-%m-%Y", r"^\d{1,2}-\d{1,2}-\d{4}$"),
    ("%Y%m%d", r"^\d{8}$"),
    ("%B %d, %Y", r"^[A-Za-z]+ \d{1,2}, \d{4}$"),
    ("%b %d, %Y", r"^[A-Za-z]+ \d{1,2}, \d{4}$"),
    ("%d %B %Y", r"^\d{1,2} [A-Za-z]+ \d{4}$"),
    ("%d %b %Y", r"^\d{1,2} [A-Za-z]+ \d{4}$"),
]


def sql_trim(e: str) -> str:
    return rf"regexp_replace({e}, '^\s+|\s+$', '', 'g')"


def sql_strip_time(e: str) -> str:
    return rf"regexp_replace({e}, '[T ]\d{{1,2}}:\d{{2}}.*$', '')"


def sql_repair(e: str) -> str:
    joined = rf"regexp_replace({e}, '(\d{{2}})\s+(\d{{2}})([-/\s])', '\1\2\3', 'g')"
    return rf"regexp_replace({joined}, '\s+', '-', 'g')"


def sql_parse(e: str, day_first: bool = False) -> str:
    patterns = list(SQL_DATE_PATTERNS)
    if day_first:
        for month, day in ((1, 2), (5, 6)):
            patterns[month], patterns[day] = patterns[day], patterns[month]
    tries = [
        f"CASE WHEN regexp_matches({e}, '{shape}') THEN try_strptime({e}, '{fmt}')::DATE END"
        for fmt, shape in patterns
    ]
    return "coalesce(" + ", ".join(tries) + ")"


def sql_standard_date(e: str, day_first: bool = False) -> str:
    """DuckDB expression of the standard date of date text ``e``."""
    t = sql_trim(e)
    return f"coalesce({sql_parse(sql_strip_time(t), day_first)}, {sql_parse(sql_strip_time(sql_repair(t)), day_first)})"


def sql_price(e: str) -> str:
    """DuckDB expression of the coerced price of price text ``e``."""
    t = sql_trim(e)
    return (
        rf"CASE WHEN regexp_matches({t}, '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') "
        f"THEN try_cast({t} AS DECIMAL(18,6)) END"
    )


_SQL_REFORMATTED = "coalesce(date <> strftime(date_std, '%Y-%m-%d'), true)"


def _sql_prepared(source: str, landing: bool) -> str:
    """Row-level cleaned columns of ``source`` before presets apply."""
    carried = "src_file, ingested_at," if landing else ""
    return f"""
SELECT transaction_id, customer_id, customer_id AS raw_customer_id, product, quantity AS raw_quantity, date, region,
       {carried}
       product.id AS product_id, product.name AS product_name, product.category AS category,
       {sql_price("product.price")} AS price,
       CASE WHEN quantity = -2147483648 THEN NULL ELSE abs(quantity::BIGINT)::INTEGER END AS quantity,
       {sql_standard_date("date")} AS date_std,
       coalesce(quantity < 0, false) AS had_negative_quantity
FROM {source}
"""


def _sql_clean(
    customer: str,
    missing: str,
    total_quantity: str,
    date_flag: str,
    extra: str = "",
    source: str = "txn_raw",
    landing: bool = True,
) -> str:
    carried = ", src_file, ingested_at" if landing else ""
    return f"""
SELECT transaction_id, {customer} AS customer_id, product_id, product_name, category, price, quantity, date,
       date_std, region, total_value, {missing} AS has_missing_customer, had_negative_quantity,
       {date_flag} AS had_date_format_issue,
       coalesce(quantity > 1000, false) OR coalesce(price < 0.01, false) OR coalesce(total_value > 100000, false)
         AS has_suspicious_values{carried}{extra}
FROM (SELECT *, CAST({total_quantity} * price AS DECIMAL(29,6)) AS total_value
      FROM ({_sql_prepared(source, landing)}) p) q
"""


def checked_sales_sql(extra: str = "", source: str = "txn_raw", landing: bool = True) -> str:
    """DuckDB SQL of ``source`` cleaned with the checked preset; ``extra`` adds
    columns computed from the raw and cleaned values."""
    return _sql_clean(
        "coalesce(customer_id, 'Unknown')", "customer_id IS NULL", "quantity", _SQL_REFORMATTED, extra, source, landing
    )


# Stored column limits, in the order a row reports the columns it breaks.
SQL_TYPE_VIOLATIONS = (
    "list_filter(["
    + ", ".join(
        f"CASE WHEN length({c}) > {n} THEN '{c}' END"
        for c, n in [
            ("transaction_id", 50),
            ("customer_id", 50),
            ("product_id", 30),
            ("product_name", 150),
            ("category", 100),
            ("date", 100),
            ("region", 100),
        ]
    )
    + ", CASE WHEN price IS NOT NULL AND try_cast(price AS DECIMAL(10,2)) IS NULL THEN 'price' END"
    + ", CASE WHEN total_value IS NOT NULL AND try_cast(total_value AS DECIMAL(12,2)) IS NULL THEN 'total_value' END"
    + "], lambda x: x IS NOT NULL)"
)


# txn_raw cleaned with the default (checked) preset, plus src_file and ingested_at.
CHECKED_SALES_SQL = checked_sales_sql()

# txn_raw cleaned the way the basic load does (customers stay null).
BASIC_SALES_SQL = _sql_clean("customer_id", "customer_id IS NULL", "quantity", _SQL_REFORMATTED)

# txn_raw cleaned the way the batch load does: GUEST first, signed totals and
# the input-wide date flag.
BATCH_SALES_SQL = _sql_clean(
    "coalesce(customer_id, 'GUEST')",
    "false",
    "raw_quantity",
    f"""CASE WHEN (SELECT bool_or(date IS NOT NULL AND {sql_standard_date("date")} IS NULL) FROM txn_raw)
         THEN date IS NOT NULL AND date_std IS NULL ELSE {_SQL_REFORMATTED} END""",
)
