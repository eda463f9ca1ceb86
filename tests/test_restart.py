"""Stopping and restarting the restartable jobs gives the uninterrupted result."""

import datetime as dt
import os
import shutil
import tempfile
from tillroll.plans.ingest import LANDING_SCHEMA, ingest_landing_json, resume_stopped_load


def drop_file(df, folder, name):
    """Write ``df`` as one Parquet file ``name`` directly inside ``folder``,
    the way an inbound file lands."""
    staging = tempfile.mkdtemp(prefix="tillroll-test-file-")
    df.coalesce(1).write.mode("overwrite").parquet(staging)
    part = [f for f in os.listdir(staging) if f.endswith(".parquet")][0]
    os.makedirs(folder, exist_ok=True)
    shutil.move(os.path.join(staging, part), os.path.join(folder, f"{name}.parquet"))


def landing_file(spark, folder, name, lines, start):
    rows = [(start + i, f, ln, body, dt.datetime(2024, 1, 1) + dt.timedelta(seconds=start + i))
            for i, (f, ln, body) in enumerate(lines)]
    drop_file(spark.createDataFrame(rows, LANDING_SCHEMA), folder, name)


def body(tid):
    return '{"transaction_id": "%s", "customer_id": "C1", "product": {"id": "P1", "price": 1.5}, "quantity": 1, "date": "2024-01-01", "region": "N"}' % tid


def test_feed_ingest_stores_the_keys_of_a_bucket_together(spark, scratch):
    # Inbound lines made up for the test, all of one file; every task gets some of them.
    landing, raw = os.path.join(scratch, "landing"), os.path.join(scratch, "raw")
    landing_file(spark, landing, "part1", [("a.jsonl", n, body(f"T{n}")) for n in range(100)], 0)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert ingest_landing_json(spark, landing, raw, os.path.join(scratch, "quarantine"), os.path.join(scratch, "ckpt")).count() == 100
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    keys = [name for _, _, names in os.walk(f"{raw}.line_keys") for name in names if name.endswith(".parquet")]
    assert len(keys) == 1


def test_feed_ingest_restarts_without_duplicates(spark, scratch):
    landing = os.path.join(scratch, "landing")
    raw, quarantine, ckpt = (os.path.join(scratch, x) for x in ("raw", "quarantine", "ckpt"))
    # Inbound lines made up for the test: good, broken, and a second delivery.
    landing_file(spark, landing, "part1", [("a.jsonl", 1, body("T1")), ("a.jsonl", 2, "["), ("a.jsonl", 3, body("T3")),
                                         ("a.jsonl", 1, body("T1"))], 0)
    first = ingest_landing_json(spark, landing, raw, quarantine, ckpt)
    assert sorted(r["msg_offset"] for r in first.collect()) == [0, 2]
    again = ingest_landing_json(spark, landing, raw, quarantine, ckpt)
    assert again.count() == 2
    landing_file(spark, landing, "part2", [("a.jsonl", 3, body("T3")), ("b.jsonl", 1, body("T9")), ("b.jsonl", 2, "")], 10)
    final = ingest_landing_json(spark, landing, raw, quarantine, ckpt)
    assert sorted(r["msg_offset"] for r in final.collect()) == [0, 2, 11]
    reasons = sorted(r["reason"] for r in spark.read.parquet(quarantine).collect())
    assert reasons == ["blank", "malformed"]
