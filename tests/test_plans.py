"""Physical plans: no Python evaluation, filters and columns reach the scan."""

import os
from tillroll.operators import history
from tillroll.plans import cleaning, reporting


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_column_pruning_reaches_the_scan(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    text = plan_text(reporting.sales_by_region(spark, base))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "src_file" not in scan and "ingested_at" not in scan


def test_catalogue_join_is_broadcast(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    assert "BroadcastHashJoin" in plan_text(reporting.enrich_fact_with_products(spark, base))


def test_monthly_report_parses_dates_after_aggregating(spark, data_dir):
    """The date expression sits above the first aggregation, so it runs once
    per distinct date text rather than once per row."""
    base = os.path.join(data_dir, "sf0.001")
    plan = reporting.monthly_sales(spark, base)._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    first_agg = max(i for i, line in enumerate(lines) if "HashAggregate" in line or "SortAggregate" in line)
    assert not any("try_to_date" in line for line in lines[first_agg:])


def test_cleaning_is_one_narrow_stage(spark, data_dir):
    """Cleaning adds no shuffle; the only exchange allowed is the one that
    spreads a single-task input over the cluster."""
    base = os.path.join(data_dir, "sf0.01")
    plan = cleaning.clean_checked(spark, base)._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "Exchange" in line]
    assert len(exchanges) <= 1 and all("RoundRobinPartitioning" in line for line in exchanges)


CATALOGUE = "product_id string, product_name string, category string, price decimal(10,2), updated_at timestamp_ntz"


def test_stored_sightings_are_dealt_out_before_they_are_summed_up(spark):
    stored = "product_id string, hour bigint, at timestamp_ntz, steady boolean, product_name string, category string, price decimal(10,2), n_sales bigint"
    reads = []

    def store(df):
        reads.append(plan_text(df))
        return spark.createDataFrame([], stored if len(reads) == 1 else df.schema)

    history.product_history(spark.createDataFrame([], stored), store)
    below = reads[1].rpartition("Aggregate")[2]
    assert "REPARTITION_BY_COL" in below
