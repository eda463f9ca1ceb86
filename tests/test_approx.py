"""Approximate reports against exact answers over the stored tables."""

import os

import pytest

from oracle import duckdb_rows
from tillroll.plans import reporting


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_distinct_customers_within_five_percent(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    exact = {
        r[0]: (r[1], r[2])
        for r in duckdb_rows(
            base, "SELECT region, count(*), count(DISTINCT customer_id) FROM txn_raw GROUP BY region"
        )
    }
    got = reporting.approx_distinct_customers_by_region(spark, base).collect()
    assert len(got) == len(exact)
    for r in got:
        n_rows, n_customers = exact[r["region"]]
        assert r["n_rows"] == n_rows
        assert abs(r["n_customers_approx"] - n_customers) <= 0.05 * n_customers


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_quantiles_are_totals_of_the_right_rank(spark, data_dir, folder):
    from tillroll.plans.inputs import CHECKED_SALES_SQL

    base = os.path.join(data_dir, folder)
    totals = {}
    sql = f"SELECT region, try_cast(total_value AS DECIMAL(12,2)) AS t FROM ({CHECKED_SALES_SQL}) c"
    for region, t in duckdb_rows(base, sql):
        if t is not None:
            totals.setdefault(region, []).append(t)
    got = reporting.approx_sale_value_quantiles(spark, base).collect()
    assert {r["region"] for r in got} == set(totals)
    for r in got:
        values = sorted(totals[r["region"]])
        n = len(values)
        assert r["n_totals"] == n
        for p, name in [(0.5, "q50"), (0.9, "q90"), (0.99, "q99")]:
            ranks = [i + 1 for i, v in enumerate(values) if v == r[name]]
            assert ranks and min(abs(k - p * n) for k in ranks) <= 0.01 * n + 1
