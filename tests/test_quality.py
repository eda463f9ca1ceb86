from collections import Counter

from rows import HAND_ROWS, hand_raw
from tillroll.operators import quality
from tillroll.operators.clean import clean
from tillroll.schemas import BATCH, CHECKED, QUALITY_ISSUES


def counts(df):
    return {r["issue"]: r["n"] for r in df.collect()}


def test_check_counts_checked_and_batch(spark):
    raw = hand_raw(spark)
    checked = quality.quality_check_counts(clean(raw, CHECKED)).collect()
    assert [r["issue"] for r in checked] == QUALITY_ISSUES
    assert [r["check_order"] for r in checked] == list(range(1, 9))
    assert [r["n"] for r in checked] == [1, 2, 2, 2, 3, 1, 1, 3]
    batch = counts(quality.quality_check_counts(clean(raw, BATCH)))
    assert batch["missing_customer"] == 0 and batch["suspicious_values"] == 2


def test_repeated_null_ids_count_as_duplicates(spark):
    rows = HAND_ROWS + [(None, "C9", None, 1, None, None)]
    df = spark.createDataFrame(rows, hand_raw(spark).schema)
    assert counts(quality.quality_check_counts(clean(df, CHECKED)))["duplicate_transactions"] == 4


def test_summary_labels_and_empty_input(spark):
    summary = quality.quality_summary(quality.quality_check_counts(clean(hand_raw(spark), CHECKED))).collect()
    assert [r["label"] for r in summary][-2:] == ["Missing Transaction Ids", "Suspicious Values"]
    empty = spark.createDataFrame([], hand_raw(spark).schema)
    assert quality.quality_summary(quality.quality_check_counts(clean(empty, CHECKED))).count() == 0


def test_issue_rows_reproduce_counts(spark):
    cleaned = clean(hand_raw(spark).selectExpr("*", "'f1' as src_file", "current_timestamp() as ingested_at"), CHECKED,
                    keep=("src_file", "ingested_at"))
    per_issue = Counter(r["issue"] for r in quality.quality_issue_rows(cleaned).collect())
    full = counts(quality.quality_check_counts(cleaned))
    for issue, n in full.items():
        if issue != "duplicate_transactions":
            assert per_issue.get(issue, 0) == n


def test_duplicate_ids_law(spark):
    raw = hand_raw(spark)
    dup = {r["transaction_id"]: (r["n_rows"], r["n_records"]) for r in quality.list_duplicate_ids(raw).collect()}
    assert dup == {"T001": (2, 2)}
    total = sum(v[0] for v in dup.values())
    assert total == counts(quality.quality_check_counts(clean(raw, CHECKED)))["duplicate_transactions"]


def test_counts_by_source_file_sum_to_totals(spark):
    raw = hand_raw(spark).selectExpr("*", "if(quantity > 1, 'a', 'b') as src_file")
    cleaned = clean(raw, CHECKED, keep=("src_file",))
    per_file = quality.quality_counts_by_source_file(cleaned).collect()
    full = counts(quality.quality_check_counts(cleaned))
    for issue in QUALITY_ISSUES:
        if issue != "duplicate_transactions":
            assert sum(r[issue] for r in per_file) == full[issue]
    assert sum(r["n_rows"] for r in per_file) == len(HAND_ROWS)


def test_raw_defect_profile(spark):
    p = quality.raw_defect_profile(hand_raw(spark)).first()
    assert (p["n_rows"], p["null_customers"], p["negative_quantities"], p["dates_without_z"], p["with_product"]) == (
        10, 1, 2, 9, 9
    )


def test_unparseable_and_ambiguous_dates(spark):
    raw = hand_raw(spark)
    assert {tuple(r) for r in quality.unparseable_date_values(raw).collect()} == {("not a date", 1)}
    amb = quality.ambiguous_date_rows(raw).collect()
    assert [(r["date"], str(r["month_first"]), str(r["day_first"])) for r in amb] == [
        ("03/04/2023", "2023-03-04", "2023-04-03")
    ]
