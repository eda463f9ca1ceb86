"""Loads from JSON files; the records and broken lines are made up for the tests."""

import json
import os

import pytest

from oracle import rows_of
from tillroll.plans import files
from tillroll.plans.loads import EmptyInput
from tillroll.sources.versions import read_stored


def record(tid, pid="P01", price=11.0, date="03/04/2023", quantity=2):
    return {"transaction_id": tid, "customer_id": None, "product": {"id": pid, "name": f"Item {pid}", "category": None, "price": price}, "quantity": quantity, "date": date, "region": "North"}


LINES = {
    "2023/a.jsonl": [json.dumps(record("T1")), json.dumps(record("T2")), "", "[", "null", '{"transaction_id": "T3"', '{},"end of line"]'],
    # T1 again, its price written as text; T2 with another quantity; a repeated name, whose last value counts.
    "b.jsonl": [json.dumps(record("T1", price="11.00")), json.dumps(record("T2", quantity=9)), '{"transaction_id": "T0", "transaction_id": "T4"}', json.dumps(record(None))],
}


@pytest.fixture
def landed(scratch):
    for name, lines in LINES.items():
        path = os.path.join(scratch, "landing", name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as f:
            f.write("\n".join(lines) + "\n")
    return os.path.join(scratch, "landing")


@pytest.fixture
def warehouse(spark, scratch):
    path = os.path.join(scratch, "warehouse")
    spark.createDataFrame([], "product_id string, product_name string, category string, price decimal(10,2), updated_at timestamp_ntz").write.parquet(os.path.join(path, "products"))
    return path


TABLES = ["customers", "products", "transactions", "rejected_lines", "rejected_records"]


def test_load_twice_and_set_aside(spark, landed, warehouse):
    loaded = rows_of(files.load_sales_files(spark, landed, warehouse).collect())
    assert [r[0] for r in loaded] == ["T1", "T4"]
    tables = {t: read_stored(spark, os.path.join(warehouse, t)).collect() for t in TABLES}
    assert sorted((r["file_name"], r["reason"]) for r in tables["rejected_lines"]) == [("2023/a.jsonl", r) for r in ("blank", "malformed", "malformed", "malformed", "not_object")]
    assert sorted((r["transaction_id"] or "", r["reason"]) for r in tables["rejected_records"]) == [("", "null_key"), ("T2", "repeated_key"), ("T2", "repeated_key")]
    assert [r["product_id"] for r in tables["products"]] == ["P01"] and [r[0] for r in tables["customers"]] == ["Unknown"]
    assert len(os.listdir(os.path.join(warehouse, "reports"))) == 1
    assert rows_of(files.load_sales_files(spark, landed, warehouse, run_reports=False).collect()) == loaded
    assert {t: rows_of(read_stored(spark, os.path.join(warehouse, t)).collect()) for t in TABLES} == {t: rows_of(rows) for t, rows in tables.items()}
    assert len(os.listdir(os.path.join(warehouse, "reports"))) == 1


def test_day_first(spark, landed, warehouse):
    dates = [{str(r["date_std"]) for r in files.load_sales_files(spark, landed, warehouse, day_first=order, run_reports=False).where("transaction_id = 'T1'").collect()} for order in (False, True)]
    assert dates == [{"2023-03-04"}, {"2023-04-03"}]


def test_nothing_is_written_without_a_record(spark, scratch, warehouse):
    folder = os.path.join(scratch, "empty")
    os.makedirs(folder)
    with open(os.path.join(folder, "x.jsonl"), "w") as f:
        f.write("null\n[\n")
    with pytest.raises(EmptyInput):
        files.load_sales_files(spark, folder, warehouse)
    with pytest.raises(EmptyInput):
        files.import_json_array_files(spark, folder, os.path.join(scratch, "imported"))
    assert os.listdir(warehouse) == ["products"] and not os.path.exists(os.path.join(scratch, "imported"))


def test_array_files(spark, scratch):
    folder = os.path.join(scratch, "arrays")
    os.makedirs(folder)
    whole = json.dumps([record("T1"), "no record", record("T1"), {"quantity": "3.0"}], indent=2)
    texts = {"whole.json": whole, "cut short.json": whole[:-1], "two.json": whole + "[]", "empty.json": "[]", "object.json": json.dumps(record("T2")), "blank.json": ""}
    for name, text in texts.items():
        with open(os.path.join(folder, name), "w") as f:
            f.write(text)
    target = os.path.join(scratch, "imported")
    got = files.import_json_array_files(spark, folder, target).collect()
    assert sorted((r["transaction_id"] or "", r["quantity"], r["src_file"]) for r in got) == [("", 3, "whole.json"), ("T1", 2, "whole.json"), ("T1", 2, "whole.json")]
    aside = {r[0] for r in read_stored(spark, os.path.join(target, "unreadable_files")).collect()}
    assert aside - {"blank.json"} == {"cut short.json", "two.json", "object.json"}
