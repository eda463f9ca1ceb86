from oracle import rows_of
from pyspark.sql import functions as F

from tillroll.operators import generate
from tillroll.operators.quality import raw_defect_profile
from tillroll.schemas import RAW_RECORD

P = ("P1", "Thing", "Misc", "9.99")


def sample(spark, ids=("T001", "T999", "T1000", "TX-77", "S-0042", None, "t5000")):
    rows = [(i, "C001", P, 1, "2023-01-01T00:00:00Z", r) for i, r in zip(ids, ["North", "", None, "north", "North", "East", "x"])]
    return spark.createDataFrame(rows, RAW_RECORD)


def test_next_id_is_numeric(spark):
    row = generate.sample_next_id(sample(spark)).first()
    assert (row["next_id"], row["next_label"]) == (1001, "T1001")
    empty = generate.sample_next_id(sample(spark, ids=("X1", None))).first()
    assert (empty["next_id"], empty["next_label"]) == (1, "T001")


def test_regions_and_fallback(spark):
    assert {r[0] for r in generate.sample_regions(sample(spark)).collect()} == {"North", "north", "East", "x"}
    none = spark.createDataFrame([("T1", "C", P, 1, "d", None), ("T2", "C", P, 1, "d", "")], RAW_RECORD)
    assert {r[0] for r in generate.sample_regions(none).collect()} == {"North", "South", "East", "West"}


def test_catalog_keeps_duplicates_of_extra(spark):
    rows = [("T1", "C", ("P04", "Keyboard", "Accessories", "49.99"), 1, "d", "R")] * 2
    cat = generate.sample_product_catalog(spark.createDataFrame(rows, RAW_RECORD)).collect()
    assert len(cat) == 11
    assert sum(1 for r in cat if r["id"] == "P04") == 2


def test_generation_is_partition_independent_and_continues_ids(spark):
    s = sample(spark)
    a = generate.generate_sales_records(s, 3000, seed=7)
    b = generate.generate_sales_records(s.repartition(5), 3000, seed=7).repartition(3)
    assert rows_of(a.collect()) == rows_of(b.collect())
    ids = sorted(int(r[0][1:]) for r in a.select("transaction_id").collect())
    assert ids == list(range(1001, 1001 + 3000 - 7))
    assert generate.generate_sales_records(s, 5, seed=7).count() == 0


def test_generation_rates_within_four_standard_errors(spark):
    n = 40000
    out = generate.generate_sales_records(sample(spark), n + 7, seed=3)
    p = raw_defect_profile(out).first()
    for observed, rate in [(p["null_customers"], 0.2 * 0.4), (p["negative_quantities"], 0.2 * 0.3), (p["dates_without_z"], 0.2 * 0.5)]:
        se = (rate * (1 - rate) / n) ** 0.5
        assert abs(observed / n - rate) <= 4 * se
    q = out.where("quantity > 0").agg(F.min("quantity"), F.max("quantity")).first()
    assert (q[0], q[1]) == (1, 20)
    assert out.where("quantity < 0").agg(F.min("quantity")).first()[0] == -10


def test_expand_keeps_sample_first(spark):
    s = sample(spark)
    out = generate.expand_sample_dataset(s, 20, seed=1)
    assert out.count() == 20
    assert generate.expand_sample_dataset(s, 3, seed=1).count() == 7


def test_expansion_rounds_continue_ids(spark):
    from tillroll.plans.expansion import expand_rounds

    s = sample(spark, ids=("T001", "T001", "T999", "T1000", "TX-77", None, "S-0042"))
    out = expand_rounds(s, rounds=3, num_records=40, seed=5).collect()
    assert [r["n_rows"] for r in out] == [40, 80, 120]
    assert [(r["first_new_id"], r["last_new_id"], r["next_id"]) for r in out] == [
        ("T1001", "T1033", 1034), ("T1034", "T1073", 1074), ("T1074", "T1113", 1114)
    ]
    assert {r["repeated_id_rows"] for r in out} == {2}


def test_uniform_cells_within_four_standard_errors(spark):
    from collections import Counter

    n = 30000
    out = generate.generate_sales_records(sample(spark), n + 7, seed=11).collect()
    checks = {
        "quantity": ([r["quantity"] for r in out if r["quantity"] > 0], range(1, 21)),
        "customer": ([r["customer_id"] for r in out if r["customer_id"]], [f"C{i:03d}" for i in range(1, 101)]),
        "region": ([r["region"] for r in out], ["North", "north", "East", "x"]),
        "day": ([r["date"][:10] for r in out if r["date"].endswith("Z")], None),
    }
    for name, (values, cells) in checks.items():
        counts = Counter(values)
        cells = list(cells) if cells is not None else sorted(counts)
        assert set(counts) == set(cells), name
        p = 1 / len(cells)
        se = (len(values) * p * (1 - p)) ** 0.5
        assert all(abs(counts[c] - len(values) * p) <= 4 * se for c in cells), name


def test_lists_are_numbered_in_order_over_several_partitions(spark):
    """Nulls come first, and equal rows have numbers of their own."""
    rows = [(i % 37 or None, str(i % 5)) for i in range(300)]
    listed = generate._indexed(spark.createDataFrame(rows, "a int, b string").repartition(7), ["a", "b"]).orderBy("idx").collect()
    assert [r["idx"] for r in listed] == list(range(300))
    assert [(r["a"], r["b"]) for r in listed] == sorted(rows, key=lambda r: (r[0] is not None, r))
