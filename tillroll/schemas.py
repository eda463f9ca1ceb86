"""Record schemas, stored column limits and the cleaning presets."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Nested product object of a raw sale record. Price stays text so that bad
# values reach the coercion step instead of failing the read.
PRODUCT = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("price", T.StringType()),
    ]
)

# The six fields of a raw sale record, in record order.
RECORD_FIELDS = ["transaction_id", "customer_id", "product", "quantity", "date", "region"]

RAW_RECORD = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product", PRODUCT),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("date", T.StringType()),
        T.StructField("region", T.StringType()),
    ]
)

# Landing columns that travel with a raw record.
LANDING_FIELDS = ["src_file", "ingested_at"]

WORKING_PRICE = T.DecimalType(18, 6)
STORED_PRICE = T.DecimalType(10, 2)
STORED_TOTAL = T.DecimalType(12, 2)
SUM_TOTAL = T.DecimalType(22, 2)

# Stored text limits in characters, in the order rows report them.
TEXT_LIMITS = [
    ("transaction_id", 50),
    ("customer_id", 50),
    ("product_id", 30),
    ("product_name", 150),
    ("category", 100),
    ("date", 100),
    ("region", 100),
]

# Columns of the cleaned working table, in order.
CLEAN_COLUMNS = [
    "transaction_id",
    "customer_id",
    "product_id",
    "product_name",
    "category",
    "price",
    "quantity",
    "date",
    "date_std",
    "region",
    "total_value",
    "has_missing_customer",
    "had_negative_quantity",
    "had_date_format_issue",
    "has_suspicious_values",
]

# The flat `sales` table: the cleaned columns without the suspicious flag.
SALES_COLUMNS = CLEAN_COLUMNS[:-1]

# Fact table of the normalising script (eleven columns) and of the batch and
# checked loads (twelve columns, with the suspicious flag).
FACT_COLUMNS_11 = [
    "transaction_id",
    "customer_id",
    "product_id",
    "quantity",
    "date",
    "date_std",
    "region",
    "total_value",
    "has_missing_customer",
    "had_negative_quantity",
    "had_date_format_issue",
]
FACT_COLUMNS_12 = FACT_COLUMNS_11 + ["has_suspicious_values"]

PRODUCT_DIM_COLUMNS = ["product_id", "product_name", "category", "price"]

# Sentinel customer ids.
UNKNOWN_CUSTOMER = "Unknown"
GUEST_CUSTOMER = "GUEST"

# The eight data-quality checks, in check order.
QUALITY_ISSUES = [
    "missing_customer",
    "negative_quantities",
    "duplicate_transactions",
    "missing_product_info",
    "invalid_prices",
    "date_issues",
    "missing_transaction_ids",
    "suspicious_values",
]


@dataclass(frozen=True)
class Thresholds:
    """Strict limits above (or below) which a sale is suspicious."""

    max_quantity: int = 1000
    min_price: str = "0.01"
    max_total: int = 100000


@dataclass(frozen=True)
class CleaningRules:
    """How one cleaning preset treats customers, totals and date flags.

    sentinel           id written for a missing customer, or None to keep null
    fill_before_flag   fill the sentinel before flagging, so nothing is flagged
    signed_total       multiply the raw signed quantity instead of its absolute value
    input_wide_dates   if any date is unparseable, the date flag of every row
                       becomes "present but unparseable"
    suspicious         add has_suspicious_values
    """

    name: str
    sentinel: str | None
    fill_before_flag: bool
    signed_total: bool
    input_wide_dates: bool
    suspicious: bool
    thresholds: Thresholds = Thresholds()


# The flat-table load: customers stay null, totals positive, no suspicious flag.
BASIC = CleaningRules("basic", None, False, False, False, False)
# The batch load: GUEST before the check, signed totals, input-wide date flag.
BATCH = CleaningRules("batch", GUEST_CUSTOMER, True, True, True, True)
# The default: flagged and Unknown-filled customers, positive totals, all flags.
CHECKED = CleaningRules("checked", UNKNOWN_CUSTOMER, False, False, False, True)

PRESETS = {r.name: r for r in (BASIC, BATCH, CHECKED)}
