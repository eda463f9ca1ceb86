"""What inbound files delivered: late rows, records sent again, and stored
transactions that a later record has overtaken."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import to_cents
from tillroll.operators.clean import clean, storable
from tillroll.operators.dedup import epoch_micros, latest_record_per_transaction, record_digest
from tillroll.schemas import CHECKED, RECORD_FIELDS, SUM_TOTAL

# Days from the sale to the arrival from which a row is late.
LATE_DAYS = 30
# What the path of a re-sent file ends in.
RESENT = ".resent"
# The columns in which a stored transaction can be out of date.
COMPARED = ["customer_id", "product_id", "quantity", "date", "date_std", "region", "total_value"]


def arrival_delays(cleaned: DataFrame, late_days: int = LATE_DAYS) -> DataFrame:
    """How long after their sale date the rows of each ``src_file`` arrived.

    Delays are calendar days, negative for a sale dated after its arrival. The
    median and the 90th percentile are exact: the smallest delay that so many of
    the file's dated rows do not exceed. Spark counts each file's delays in the
    tasks that read it, so a large file is a short histogram when it is shuffled.
    """
    delay = F.datediff(F.to_date("ingested_at"), "date_std")

    def share(p: float) -> Column:
        return F.expr(f"percentile_disc({p}) within group (order by delay)").cast("int")

    return (
        cleaned.select("src_file", delay.alias("delay"))
        .groupBy("src_file")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count("delay").alias("dated_rows"),
            F.count_if(F.col("delay") >= late_days).alias("late_rows"),
            F.min("delay").alias("min_delay"),
            share(0.5).alias("median_delay"),
            share(0.9).alias("p90_delay"),
            F.max("delay").alias("max_delay"),
        )
    )


def resent_file_overlap(raw: DataFrame) -> DataFrame:
    """For each re-sent file, how many of its distinct records the original file
    also holds, and how many are new.

    Rows are grouped by re-sent file and record, once as the re-sent file's own
    and once as those of its original, so no two files are joined row by row.
    """
    own = F.col("src_file").endswith(RESENT)
    # Only originals of a re-sent file take part; the list has a row a re-sent file.
    resent = raw.where(own).select(F.col("src_file").alias("file")).distinct()
    originals = raw.select(F.concat("src_file", F.lit(RESENT)).alias("file"), F.lit(False).alias("own"), *RECORD_FIELDS)
    rows = raw.where(own).select(F.col("src_file").alias("file"), F.lit(True).alias("own"), *RECORD_FIELDS).unionByName(originals.join(resent, "file", "left_semi"))
    records = rows.groupBy("file", *RECORD_FIELDS).agg(F.bool_or("own").alias("own"), F.bool_or(~F.col("own")).alias("original")).where("own")
    return records.groupBy("file").agg(F.count(F.lit(1)).alias("n_records"), F.count_if("original").alias("already_delivered")).select(
        F.col("file").alias("src_file"),
        F.left("file", F.char_length("file") - len(RESENT)).alias("original_file"),
        "n_records",
        "already_delivered",
        (F.col("n_records") - F.col("already_delivered")).alias("new_records"),
    )


# What became of a raw row when its batch was merged, in the order in which outcomes apply.
OUTCOMES = ["loaded", "repeated", "superseded", "tied", "null_key", "type_violation"]


def reconcile_load(raw: DataFrame) -> DataFrame:
    """What a merge of ``raw`` into the stored transactions did with the rows of
    each ``src_file``, and the sales that it loaded from the file.

    A row without an id or one that cannot be stored is rejected. Of an id's other
    rows the latest is loaded, from the first of several files; its record's other
    rows are repeated, and older records superseded. If the latest rows disagree,
    all rows of the id are tied. Equal rows are counted before ids are compared, so
    an id on very many rows is short when its versions meet.
    """
    cleaned = clean(raw.withColumn("_record", record_digest()), CHECKED, keep=("src_file", "ingested_at", "_record"))
    rejected = F.when(F.col("transaction_id").isNull(), "null_key").when(~storable(cleaned), "type_violation")
    at = epoch_micros(F.col("ingested_at"), raw.schema["ingested_at"].dataType)
    rows = cleaned.select("src_file", "transaction_id", rejected.alias("rejected"), at.alias("at"), F.col("_record").alias("record"), to_cents(F.col("total_value")).alias("total"))
    counts = rows.where("rejected is null").groupBy("transaction_id", "record", "src_file", "at").agg(F.count(F.lit(1)).alias("n"), F.max("total").alias("total"))
    per_id = counts.groupBy("transaction_id").agg(F.max(F.struct("at", "record")).alias("hi"), F.min(F.struct((-F.col("at")).alias("at"), "record", "src_file")).alias("lo"))
    n = F.col("n")
    tied = ~F.col("hi.record").eqNullSafe(F.col("lo.record"))
    same = F.col("record").eqNullSafe(F.col("hi.record"))
    first = same & (F.col("at") == F.col("hi.at")) & (F.col("src_file") == F.col("lo.src_file"))
    judged = counts.join(per_id, "transaction_id").select(
        "src_file",
        n.alias("n_rows"),
        F.when(~tied & first, 1).otherwise(0).alias("loaded"),
        F.when(~tied & first, n - 1).when(~tied & same, n).otherwise(0).alias("repeated"),
        F.when(~tied & ~same, n).otherwise(0).alias("superseded"),
        F.when(tied, n).otherwise(0).alias("tied"),
        *[F.lit(0).alias(c) for c in OUTCOMES[4:]],
        F.when(~tied & first, F.col("total")).alias("loaded_sales"),
    )
    others = rows.where("rejected is not null").select("src_file", F.lit(1).alias("n_rows"), *[F.lit(0).alias(c) for c in OUTCOMES[:4]], *[(F.col("rejected") == c).cast("int").alias(c) for c in OUTCOMES[4:]], F.lit(None).cast("decimal(12,2)").alias("loaded_sales"))
    sums = [F.sum(c).cast("bigint").alias(c) for c in ["n_rows", *OUTCOMES]]
    return judged.unionByName(others).groupBy("src_file").agg(*sums, F.sum("loaded_sales").cast(SUM_TOTAL).alias("loaded_sales"))


def stale_transactions(raw: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored transactions that differ from the latest record of their id, with
    the names of the columns that differ.

    Two nulls are equal. An id whose latest records disagree has no version to
    compare with, and ids on one side only are left out.
    """
    latest = latest_record_per_transaction(raw).where("not tied")
    source = clean(latest, CHECKED).withColumn("total_value", to_cents(F.col("total_value")))
    source = source.select("transaction_id", F.struct(*COMPARED).alias("source"))
    both = stored.select("transaction_id", F.struct(*COMPARED).alias("stored")).join(source, "transaction_id")
    names = [F.when(~F.col(f"stored.{c}").eqNullSafe(F.col(f"source.{c}")), F.lit(c)) for c in COMPARED]
    found = both.select("transaction_id", F.array_compact(F.array(*names)).alias("differs"), F.col("stored.total_value").alias("stored_total"), F.col("source.total_value").alias("source_total"))
    return found.where(F.size("differs") > 0)
