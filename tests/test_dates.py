import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillroll.functions import date_pattern, has_time_part, standardize_date

CASES = [
    ("2023-07-22", dt.date(2023, 7, 22)),
    ("  2023-07-22 ", dt.date(2023, 7, 22)),
    ("2023-07-22T10:00:00Z", dt.date(2023, 7, 22)),
    ("2023-07-22T23:30:00-05:00", dt.date(2023, 7, 22)),
    ("07-22-2023", dt.date(2023, 7, 22)),
    ("20230722", dt.date(2023, 7, 22)),
    ("July 22, 2023", dt.date(2023, 7, 22)),
    ("22 Jul 2023", dt.date(2023, 7, 22)),
    ("20 23-07-22", dt.date(2023, 7, 22)),
    ("15/01/2023", dt.date(2023, 1, 15)),
    ("01/15/2023", dt.date(2023, 1, 15)),
    ("2023 01 15", dt.date(2023, 1, 15)),
    ("03/04/2023", dt.date(2023, 3, 4)),
    ("2023/7/2", dt.date(2023, 7, 2)),
    ("2023-07-22 08:15", dt.date(2023, 7, 22)),
    ("2023-02-30", None),
    ("2023-02-30T10:00:00Z", None),
    ("2023-07-22 8:15\n", dt.date(2023, 7, 22)),
    ("31/31/2023", None),
    ("not a date", None),
    ("", None),
    ("   ", None),
    (None, None),
]


def test_standardize_date_cases(spark):
    df = spark.createDataFrame([(t,) for t, _ in CASES], "d string")
    got = [r[0] for r in df.select(standardize_date(F.col("d"))).collect()]
    assert got == [want for _, want in CASES]


@pytest.mark.parametrize(
    "text,pattern,has_time",
    [
        ("2023-01-15T00:00:00Z", "yyyy-M-d", True),
        ("2023-01-15", "yyyy-M-d", False),
        ("03/04/2023", "M/d/yyyy", False),
        ("15/01/2023", "d/M/yyyy", False),
        ("2023 01 15", "yyyy M d", False),
        ("20230115", "yyyyMMdd", False),
        ("July 2, 2023", "MMMM d, yyyy", False),
        ("20 23-07-22", "repaired", False),
        ("not a date", "unparseable", False),
        ("", "unparseable", False),
        (None, None, False),
    ],
)
def test_date_pattern(spark, text, pattern, has_time):
    row = spark.createDataFrame([(text,)], "d string").select(
        date_pattern(F.col("d")).alias("p"), has_time_part(F.col("d")).alias("t")
    ).first()
    assert (row["p"], row["t"]) == (pattern, has_time)


def test_month_first_wins_when_both_readings_valid(spark):
    row = spark.createDataFrame([("1/2/2023",)], "d string").select(standardize_date(F.col("d"))).first()
    assert row[0] == dt.date(2023, 1, 2)
