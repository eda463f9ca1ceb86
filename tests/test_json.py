from tillroll.sources.json_records import quarantine_malformed_json, read_sales_json

# Inbound lines made up for the test, including broken and non-object ones.
LINES = [
    (1, '{"transaction_id": "T1", "customer_id": null, "product": {"id": "P1", "name": "Caf\\u00e9 \\"x\\"", "category": "c", "price": 38.61}, "quantity": 3, "date": "2023-01-01", "region": "North"}'),
    (2, '{"transaction_id": "T2", "product": "P1", "quantity": "3.0", "Region": "South", "coupon": {"code": "X"}}'),
    (3, '{"transaction_id": 5, "product": {"id": "P2", "price": "n/a"}, "quantity": "two", "region": "East"}'),
    (4, '{"transaction_id": "T4", "product": null, "quantity": 2.5}'),
    (5, "{}"),
    (6, ""),
    (7, "   "),
    (8, "["),
    (9, "]"),
    (10, "null"),
    (11, '{"transaction_id": "T11", "cus'),
    (12, "42"),
    (13, '"text"'),
    (14, "[1, 2]"),
    (15, '{"transaction_id": "T15", "quantity": 4.0, "product": {"id": "P3", "price": 10}}'),
]


def lines(spark):
    return spark.createDataFrame(LINES, "msg_offset bigint, body string")


def test_read_sales_json_fields(spark):
    rows = {r["msg_offset"]: r for r in read_sales_json(lines(spark), keep_before=("msg_offset",)).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 15]
    assert rows[1]["product"]["name"] == 'Café "x"' and rows[1]["product"]["price"] == "38.61"
    assert rows[1]["customer_id"] is None and rows[1]["quantity"] == 3
    assert rows[2]["product"] is None and rows[2]["quantity"] == 3 and rows[2]["region"] is None
    assert rows[3]["transaction_id"] is None and rows[3]["quantity"] is None
    assert rows[3]["product"]["price"] == "n/a"
    assert rows[4]["product"] is None and rows[4]["quantity"] is None
    assert all(v is None for v in rows[5][1:])
    assert rows[15]["quantity"] == 4 and rows[15]["product"]["price"] == "10"


def test_quarantine_reasons_and_law(spark):
    q = {r["msg_offset"]: r["reason"] for r in quarantine_malformed_json(lines(spark), keep=("msg_offset",)).collect()}
    assert q == {6: "blank", 7: "blank", 8: "malformed", 9: "malformed", 10: "not_object", 11: "malformed",
                 12: "not_object", 13: "not_object", 14: "not_object"}
    parsed = read_sales_json(lines(spark)).count()
    assert parsed + len(q) == len(LINES)


def test_read_json_array_files(spark, scratch):
    import json
    import os

    from tillroll.sources.json_records import read_json_files

    # Two made-up records in one JSON array file, one of them with nulls.
    records = [
        {"transaction_id": "T1", "customer_id": "C1", "product": {"id": "P1", "name": "n", "category": "c",
         "price": "1.50"}, "quantity": 2, "date": "2023-01-01", "region": "North"},
        {"transaction_id": "T2", "customer_id": None, "product": None, "quantity": -1, "date": None, "region": None},
    ]
    path = os.path.join(scratch, "sales.json")
    with open(path, "w") as f:
        json.dump(records, f)
    rows = {r["transaction_id"]: r for r in read_json_files(spark, path, array_files=True).collect()}
    assert set(rows) == {"T1", "T2"}
    assert rows["T1"]["product"]["price"] == "1.50" and rows["T2"]["quantity"] == -1
    assert rows["T2"]["product"] is None


def test_a_line_with_more_than_one_value_is_malformed(spark):
    bodies = ['{"transaction_id": "A"}{"transaction_id": "B"}', '{"transaction_id": "A"} trailing', '{"transaction_id": "A"}]', '{"transaction_id": "A"},{"transaction_id": "B"}', '{"transaction_id": "A"},"end of line"']
    df = spark.createDataFrame([(b,) for b in bodies] + [(' {"transaction_id": "C", "quantity": 2.99999999999} ',)], "body string")
    assert [(r["transaction_id"], r["quantity"]) for r in read_sales_json(df).collect()] == [("C", None)]
    assert {r["body"]: r["reason"] for r in quarantine_malformed_json(df).collect()} == dict.fromkeys(bodies, "malformed")
