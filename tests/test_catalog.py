import os

import pytest

from rows import hand_raw, valid_rows
from tillroll.operators.clean import clean
from tillroll.plans import catalog, loads
from tillroll.schemas import BASIC, RAW_RECORD


def test_insert_select_fills_star_tables(spark, scratch):
    database = "test_star_" + os.path.basename(scratch).replace("-", "_")
    catalog.create_star_tables(spark, database, os.path.join(scratch, "db"))
    catalog.create_star_tables(spark, database, os.path.join(scratch, "db"))
    sales = clean(spark.createDataFrame(valid_rows(), RAW_RECORD), BASIC)
    catalog.insert_select(sales, database)
    rows = {r["table_name"]: r["rows"] for r in catalog.table_rows(spark, database).collect()}
    assert rows == {"customers": 5, "products": 3, "transactions": 12}
    assert "Unknown" in {r[0] for r in spark.table(f"{database}.customers").collect()}
    types = dict((c.name, c.dataType) for c in spark.catalog.listColumns("transactions", database))
    assert types["total_value"] == "decimal(12,2)"


def test_insert_select_refuses_bad_keys(spark, scratch):
    database = "test_refused_" + os.path.basename(scratch).replace("-", "_")
    catalog.create_star_tables(spark, database, os.path.join(scratch, "db"))
    with pytest.raises(loads.LoadRejected):
        catalog.insert_select(clean(hand_raw(spark), BASIC), database)
    assert all(r["rows"] == 0 for r in catalog.table_rows(spark, database).collect())
