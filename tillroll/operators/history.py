"""How products and monthly sales looked over time: the versions of each product,
and monthly sales as known at the end of each later month."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.numbers import price_to_cents, to_cents
from tillroll.operators.clean import clean
from tillroll.operators.dedup import epoch_micros
from tillroll.schemas import CHECKED, RECORD_FIELDS, SUM_TOTAL
from tillroll.sources.tables import dealt

ATTRIBUTES = ["product_name", "category", "price"]
HOUR = 3_600_000_000


def product_sightings(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """(product_id, hour, at, steady, product_name, category, price, n_sales): one
    row for every instant at which a product was seen in a sale or the catalogue.

    An instant is ``steady`` if all that was seen then agrees, a null being a value
    of its own. ``n_sales`` counts the instant's sales, repeated rows included.
    """
    sales = clean(raw, CHECKED, keep=("ingested_at",)).where(F.col("product_id").isNotNull())
    sales = sales.select("product_id", F.col("ingested_at").alias("at"), *ATTRIBUTES, F.lit(1).alias("n"))
    stored = catalog.select("product_id", F.col("updated_at").alias("at"), *ATTRIBUTES, F.lit(0).alias("n")).where(F.col("product_id").isNotNull())
    rows = sales.withColumn("price", price_to_cents(F.col("price"))).unionByName(stored.withColumn("price", price_to_cents(F.col("price"))))
    seen = F.struct(*ATTRIBUTES)
    found = dealt(rows, "product_id", "at").groupBy("product_id", "at").agg(F.min(seen).alias("low"), F.max(seen).alias("high"), F.sum("n").alias("n_sales"))
    hour = F.floor(epoch_micros(F.col("at"), rows.schema["at"].dataType) / HOUR)
    return found.select("product_id", hour.alias("hour"), "at", F.col("low").eqNullSafe(F.col("high")).alias("steady"), "low.*", "n_sales")


def product_history(sightings: DataFrame, store: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
    """The versions of each product, with the time each was valid and its sales.

    A version is a run of steady instants with the same attributes; an attribute
    not given keeps its last known value. Versions follow each other without a gap,
    and the last has no end. Sales before a product's first steady instant belong to
    no version.

    One product can have a large share of all sales, so no window holds all of its
    instants: each hour is ordered by itself, and what an hour takes over from
    earlier and later ones comes from a summary with one row an hour. ``store``
    writes rows that are read twice and reads them back. They are dealt out by hour
    before they are summed up, so that no task has to sort all rows of a stored file,
    and the summary and the join share that one shuffle.
    """
    keys = ["product_id", "hour"]
    hours = Window.partitionBy("product_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours_back = Window.partitionBy("product_id").orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy(*keys).orderBy("at")
    earlier = within.rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy(*keys).orderBy(F.desc("at")).rowsBetween(Window.unboundedPreceding, -1)

    # The last known attributes before each instant; "steady" tells whether there are any.
    sightings = store(sightings).repartition(*keys)
    state = ["steady", *ATTRIBUTES]
    given = {c: F.when(F.col("steady"), F.col(c)) for c in state}
    ends = sightings.groupBy(*keys).agg(*[F.max_by(c, F.when(given[c].isNotNull(), F.col("at"))).alias(c) for c in state])
    ends = ends.select(*keys, *[F.last(c, ignorenulls=True).over(hours).alias(f"{c}_before") for c in state])
    known = sightings.join(ends, keys).select(
        *keys, "at", "n_sales", *[given[c].alias(c) for c in state],
        *[F.coalesce(F.last(given[c], ignorenulls=True).over(earlier), f"{c}_before").alias(f"{c}_before") for c in state],
    )
    filled = {c: F.coalesce(c, f"{c}_before") for c in ATTRIBUTES}
    same = F.col("steady_before").isNotNull()
    for c in ATTRIBUTES:
        same = same & filled[c].eqNullSafe(F.col(f"{c}_before"))
    begins = F.col("steady").isNotNull() & ~same
    marked = store(known.select(*keys, "at", "n_sales", F.when(begins, F.col("at")).alias("start"), F.when(begins, F.struct(*[filled[c].alias(c) for c in ATTRIBUTES])).alias("version"))).repartition(*keys)

    # The version that each instant belongs to, and the start of the next one.
    starts = marked.groupBy(*keys).agg(F.min("start").alias("first"), F.max("start").alias("last"))
    starts = starts.select(*keys, F.max("last").over(hours).alias("before"), F.min("first").over(hours_back).alias("after"))
    placed = marked.join(starts, keys).select(
        "product_id", "n_sales", "version",
        F.coalesce("start", F.max("start").over(earlier), "before").alias("valid_from"),
        F.coalesce(F.min("start").over(later), "after").alias("valid_to"),
    )
    versions = placed.where("valid_from is not null").groupBy("product_id", "valid_from").agg(F.max("valid_to").alias("valid_to"), F.max("version").alias("version"), F.sum("n_sales").alias("n_sales"))
    return versions.select("product_id", "valid_from", "valid_to", "version.*", "n_sales")


def monthly_sales_restatement(raw: DataFrame) -> DataFrame:
    """Sales of each month as known at the end of every month in which rows arrived.

    Known of a transaction is its latest record so far; while several latest records
    disagree it counts nowhere. A transaction is first reduced to one row for each
    month in which it arrived, however often it was sent. These rows move it out of
    one sale month and into another, and the moves add up to the restated figures.
    """
    rest = [c for c in RECORD_FIELDS if c != "transaction_id"]
    at = epoch_micros(F.col("ingested_at"), raw.schema["ingested_at"].dataType)
    rows = raw.where(F.col("transaction_id").isNotNull()).withColumn("arrived", F.date_format(F.to_date("ingested_at"), "yyyy-MM"))
    record = F.struct(*rest).alias("record")
    latest = rows.groupBy("transaction_id", "arrived").agg(F.max(F.struct(at.alias("at"), record)).alias("high"), F.min(F.struct((-at).alias("at"), record)).alias("low"))
    latest = latest.select("transaction_id", "arrived", F.col("high.record").eqNullSafe(F.col("low.record")).alias("sure"), "high.record.*")
    cleaned = clean(latest, CHECKED, keep=("arrived", "sure"))
    month = F.when(F.col("sure"), F.date_format("date_std", "yyyy-MM"))
    known = cleaned.select("transaction_id", "arrived", month.alias("month"), to_cents(F.col("total_value")).alias("total"))

    by_arrival = Window.partitionBy("transaction_id").orderBy("arrived")
    now = F.struct("month", F.lit(1).alias("n"), F.col("total").isNotNull().cast("int").alias("priced"), F.coalesce("total", F.lit(0)).cast(SUM_TOTAL).alias("sales"))
    moves = known.select("arrived", now.alias("into"), F.lag(now).over(by_arrival).alias("out"))
    undone = F.struct("out.month", (-F.col("out.n")).alias("n"), (-F.col("out.priced")).alias("priced"), (-F.col("out.sales")).cast(SUM_TOTAL).alias("sales"))
    moves = moves.select("arrived", F.explode(F.array("into", undone)).alias("move")).select("arrived", "move.*").where("month is not null")
    moves = moves.groupBy("month", "arrived").agg(*[F.sum(c).alias(c) for c in ("n", "priced", "sales")])

    # One row for every report month, also those in which nothing changed.
    by_report = Window.partitionBy("month").orderBy("arrived")
    so_far = moves.select("month", "arrived", F.lead("arrived").over(by_report).alias("next"), *[F.sum(c).over(by_report).alias(c) for c in ("n", "priced", "sales")])
    reports = rows.agg(F.sort_array(F.collect_set("arrived"))).scalar()
    held = F.filter("reports", lambda m: (m >= F.col("arrived")) & (F.col("next").isNull() | (m < F.col("next"))))
    restated = so_far.withColumn("reports", reports).select("month", F.explode(held).alias("report_month"), F.col("n").alias("n_transactions"), F.when(F.col("priced") > 0, F.col("sales")).cast(SUM_TOTAL).alias("monthly_sales"))
    known_sales = F.coalesce("monthly_sales", F.lit(0))
    change = known_sales - F.coalesce(F.lag("monthly_sales").over(Window.partitionBy("month").orderBy("report_month")), F.lit(0))
    return restated.withColumn("change", change.cast(SUM_TOTAL))
