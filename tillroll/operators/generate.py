"""Growing a small sample of sale records into a large test dataset.

Generation is a distributed job: ``spark.range`` numbers the new rows and
every random choice is a hash of ``(seed, transaction number, field)``, so the
same seed gives the same rows however the work is split, and repeated
expansions never reuse a draw. Products and regions are picked by joining a
row index to the numbered product and region lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.schemas import PRODUCT, RECORD_FIELDS
from tillroll.sources.tables import shared_dir

# Products added to the sample's own products: id, name, category, price.
EXTRA_PRODUCTS = [
    ("P04", "Keyboard", "Accessories", "49.99"),
    ("P05", "Headphones", "Audio", "129.99"),
    ("P06", "Smartphone", "Electronics", "799.99"),
    ("P07", "Tablet", "Electronics", "499.99"),
    ("P08", "USB Drive", "Storage", "15.99"),
    ("P09", "External HDD", "Storage", "89.99"),
    ("P10", "Camera", "Electronics", "349.99"),
    ("P11", "Printer", "Office", "199.99"),
    ("P12", "Speaker", "Audio", "79.99"),
    ("P13", "Router", "Networking", "59.99"),
]

# Regions used when the sample has none.
FALLBACK_REGIONS = ["North", "South", "East", "West"]

# Defect rates of generated rows: share of issue rows, and within those the
# shares with a null customer, a negative quantity and a non-standard date.
ISSUE_RATE = 0.2
NULL_CUSTOMER_RATE = 0.4
NEGATIVE_QUANTITY_RATE = 0.3
ODD_DATE_RATE = 0.5

# Date formats of issue rows (chosen uniformly), and the normal format.
ODD_DATE_FORMATS = ["yyyy-MM-dd", "dd/MM/yyyy", "MM/dd/yyyy", "yyyy MM dd"]
NORMAL_DATE_FORMAT = "yyyy-MM-dd'T'00:00:00'Z'"

# Generated sale dates are the days of this year.
SALE_YEAR = 2023
CUSTOMER_COUNT = 100
MAX_QUANTITY = 20
MAX_NEGATIVE = 10

_UNIT = 1 << 52


def sample_product_catalog(sample: DataFrame, extra=EXTRA_PRODUCTS) -> DataFrame:
    """The sample's distinct non-null product objects, then the extra list."""
    spark = sample.sparkSession
    own = (
        sample.where(F.col("product").isNotNull())
        .select("product.*")
        .distinct()
        .withColumn("origin", F.lit("sample"))
    )
    added = spark.createDataFrame(list(extra), PRODUCT).withColumn("origin", F.lit("extra"))
    return own.unionByName(added)


def sample_regions(sample: DataFrame) -> DataFrame:
    """Distinct regions that are neither null nor empty; the four compass
    points when there are none."""
    own = sample.select("region").where(F.col("region").isNotNull() & (F.col("region") != "")).distinct()
    if own.isEmpty():
        return sample.sparkSession.createDataFrame([(r,) for r in FALLBACK_REGIONS], "region string")
    return own


def sample_next_id(sample: DataFrame) -> DataFrame:
    """The number new ids continue from: greatest numeric ``T<digits>`` + 1.
    Ids whose number does not fit a bigint are ignored."""
    tid = F.col("transaction_id")
    number = F.substring(tid, 2, 1 << 30).try_cast("decimal(38,0)")
    top = sample.where(tid.rlike("^T[0-9]+$")).agg(F.max(F.when(number < F.lit((1 << 63) - 1), number)).alias("top"))
    next_id = F.coalesce(F.col("top") + 1, F.lit(1)).cast("bigint")
    return top.select(next_id.alias("next_id")).select(
        "next_id", F.format_string("T%03d", F.col("next_id")).alias("next_label")
    )


def _draw(seed: int, field: str) -> Column:
    return F.xxhash64(F.lit(seed), F.col("num"), F.lit(field))


def _pick(seed: int, field: str, n) -> Column:
    return F.pmod(_draw(seed, field), F.lit(n) if isinstance(n, int) else n)


def _chance(seed: int, field: str, p: float) -> Column:
    return (F.pmod(_draw(seed, field), F.lit(_UNIT)) / F.lit(float(_UNIT))) < F.lit(p)


def _indexed(df: DataFrame, order: list[str]) -> DataFrame:
    """``df`` with its rows numbered from 0 in ``idx``, in ``order``.

    Rows are dealt out by range and numbered within each partition, after as many
    as the partitions before it have; no task sorts the whole list.
    """
    keys = [F.asc_nulls_first(c) for c in order]
    shared_dir(df.sparkSession)
    # The ranges are sampled, so they are fixed before they are read twice.
    dealt = df.repartitionByRange(*keys).withColumn("_part", F.spark_partition_id()).checkpoint()
    sizes = dealt.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = sizes.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_part").orderBy(*keys))
    return dealt.withColumn("_place", place).join(before, "_part").select(*df.columns, (F.col("_before") + F.col("_place") - 1).alias("idx"))


def generate_sales_records(sample: DataFrame, num_records: int = 500, seed: int = 0) -> DataFrame:
    """New records continuing the sample's ids: ``num_records`` minus the
    sample's rows, none if that is not positive."""
    spark: SparkSession = sample.sparkSession
    n_new = num_records - sample.count()
    if n_new <= 0:
        return spark.createDataFrame([], sample.select(*RECORD_FIELDS).schema)

    start = sample_next_id(sample).first()["next_id"]
    products = _indexed(
        sample_product_catalog(sample), ["origin", "id", "name", "category", "price"]
    ).select("idx", F.struct("id", "name", "category", "price").alias("product"))
    regions = _indexed(sample_regions(sample), ["region"])
    n_products = products.count()
    n_regions = regions.count()

    rows = spark.range(n_new).select((F.col("id") + F.lit(start)).alias("num"))
    issue = _chance(seed, "issue", ISSUE_RATE)
    customer = F.when(
        issue & _chance(seed, "null_customer", NULL_CUSTOMER_RATE), F.lit(None).cast("string")
    ).otherwise(F.format_string("C%03d", _pick(seed, "customer", CUSTOMER_COUNT) + 1))
    quantity = F.when(
        issue & _chance(seed, "negative", NEGATIVE_QUANTITY_RATE),
        -(_pick(seed, "negative_quantity", MAX_NEGATIVE) + 1),
    ).otherwise(_pick(seed, "quantity", MAX_QUANTITY) + 1)
    day = F.date_add(F.make_date(F.lit(SALE_YEAR), F.lit(1), F.lit(1)), _pick(seed, "day", 365).cast("int"))
    fmt = _pick(seed, "date_format", len(ODD_DATE_FORMATS))
    odd_date = F.coalesce(
        *[F.when(fmt == i, F.date_format(day, f)) for i, f in enumerate(ODD_DATE_FORMATS)]
    )
    date = F.when(issue & _chance(seed, "odd_date", ODD_DATE_RATE), odd_date).otherwise(
        F.date_format(day, NORMAL_DATE_FORMAT)
    )
    drawn = rows.select(
        "num",
        F.format_string("T%03d", F.col("num")).alias("transaction_id"),
        customer.alias("customer_id"),
        _pick(seed, "product", n_products).alias("product_idx"),
        quantity.cast("int").alias("quantity"),
        date.alias("date"),
        _pick(seed, "region", n_regions).alias("region_idx"),
    )
    with_product = drawn.join(products, drawn.product_idx == products.idx).drop("idx")
    with_region = with_product.join(regions, with_product.region_idx == regions.idx).drop("idx")
    return with_region.select(*RECORD_FIELDS)


def expand_sample_dataset(sample: DataFrame, num_records: int = 500, seed: int = 0) -> DataFrame:
    """The sample rows unchanged followed by the generated rows."""
    return sample.select(*RECORD_FIELDS).unionByName(generate_sales_records(sample, num_records, seed))
