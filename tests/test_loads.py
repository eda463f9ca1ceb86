import os

import pytest
from pyspark.sql import functions as F

from oracle import rows_of
from rows import hand_raw, valid_rows
from tillroll.operators.clean import clean
from tillroll.operators.star import fact_transactions
from tillroll.plans import loads
from tillroll.schemas import BASIC, BATCH, CHECKED, RAW_RECORD
from tillroll.sources.versions import publish, read_stored, replace_table, stored_folders, write_version


def valid(spark, **kw):
    return spark.createDataFrame(valid_rows(**kw), RAW_RECORD)


def test_full_refresh_writes_and_reruns_identically(spark, scratch):
    path = os.path.join(scratch, "sales")
    first = rows_of(loads.full_refresh_sales_table(clean(valid(spark), BASIC), path).collect())
    assert len(first) == 12
    again = rows_of(loads.full_refresh_sales_table(clean(valid(spark), BASIC), path).collect())
    assert first == again
    assert dict(loads.stored_sales(clean(valid(spark), BASIC)).dtypes)["total_value"] == "decimal(12,2)"


def test_full_refresh_refuses_bad_keys_and_keeps_table(spark, scratch):
    path = os.path.join(scratch, "sales")
    loads.full_refresh_sales_table(clean(valid(spark), BASIC), path)
    before = rows_of(read_stored(spark, path).collect())
    with pytest.raises(loads.LoadRejected):
        loads.full_refresh_sales_table(clean(hand_raw(spark), BASIC), path)
    assert rows_of(read_stored(spark, path).collect()) == before


def test_basic_load_stops_on_empty_input(spark, scratch):
    empty = spark.createDataFrame([], RAW_RECORD)
    with pytest.raises(loads.EmptyInput):
        loads.basic_etl_load(empty, os.path.join(scratch, "sales"))
    assert not os.path.exists(os.path.join(scratch, "sales"))


def test_star_load_order_rows_and_batches(spark, scratch):
    out = loads.load_star_schema(clean(valid(spark), BATCH), scratch, batch_size=5).collect()
    assert [(r["load_order"], r["table_name"]) for r in out] == [(1, "customers"), (2, "products"), (3, "transactions")]
    rows = {r["table_name"]: (r["rows"], r["batches"]) for r in out}
    assert rows["transactions"] == (12, 3)
    assert rows["products"] == (3, 1)
    assert "GUEST" in {r[0] for r in read_stored(spark, os.path.join(scratch, "customers")).collect()}
    # Dimensions are written before the fact: compare the data files' times.
    def newest(name):
        (folder,) = (os.path.join(scratch, f) for f in stored_folders(spark, os.path.join(scratch, name)))
        return max(os.path.getmtime(os.path.join(folder, f)) for f in os.listdir(folder) if f.endswith(".parquet"))

    assert newest("customers") <= newest("products") <= newest("transactions")


def test_append_in_batches(spark, scratch):
    target = os.path.join(scratch, "t")
    fact_transactions(clean(valid(spark), CHECKED)).withColumn("loaded_at", F.localtimestamp()).write.parquet(target)
    out = loads.append_in_batches(fact_transactions(clean(valid(spark, prefix="T2"), BATCH)), target, 5).first()
    assert tuple(out) == ("transactions", 12, 3)
    assert read_stored(spark, target).count() == 24
    empty = loads.append_in_batches(fact_transactions(clean(spark.createDataFrame([], RAW_RECORD), BATCH)), target, 5)
    assert tuple(empty.first()) == ("transactions", 0, 0)


def stored_fact(spark, scratch):
    target = os.path.join(scratch, "fact")
    fact_transactions(clean(valid(spark), CHECKED)).withColumn("loaded_at", F.localtimestamp()).write.parquet(target)
    return target


def test_repeated_star_loads_leave_the_tables_of_one(spark, scratch):
    def counts(name):
        return [read_stored(spark, os.path.join(scratch, name, t)).count() for t in ("customers", "products", "transactions")]

    for name, load in {
        "star": lambda path: loads.load_star_schema(clean(valid(spark), BATCH), path),
        "checked": lambda path: loads.checked_etl_load(valid(spark), path),
        "normal": lambda path: loads.normalize_sales_to_star(clean(valid(spark), BASIC), path),
    }.items():
        first = rows_of(load(os.path.join(scratch, name)).collect())
        once = counts(name)
        assert rows_of(load(os.path.join(scratch, name)).collect()) == first and counts(name) == once


def test_unfinished_replacement_leaves_the_table_readable(spark, scratch):
    """A write that stopped before its end is passed over, by readers and by
    the next replacement."""
    path = os.path.join(scratch, "t")
    spark.range(3).write.parquet(path)
    replace_table(read_stored(spark, path).where("id > 0"), path)
    assert read_stored(spark, path).count() == 2
    write_version(spark.range(9), path)
    assert read_stored(spark, path).count() == 2
    # Stopped while writing the manifest.
    publish(spark, scratch, {"t": write_version(spark.range(9), path)})
    os.rename(os.path.join(scratch, "_manifests", "000000002", "_SUCCESS"), os.path.join(scratch, "moved"))
    assert read_stored(spark, path).count() == 2
    replace_table(spark.range(7), path)
    assert read_stored(spark, path).count() == 7


def test_reports_are_optional(spark, scratch):
    loads.checked_etl_load(valid(spark), scratch, run_reports=False)
    assert not os.path.exists(os.path.join(scratch, "reports"))
