"""Small raw sale records built by the tests, including odd rows.

The ids, customers and products are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from tillroll.schemas import RAW_RECORD


def product(pid, name, price, category="Gadgets"):
    return (pid, name, category, price)


# The ten hand-sized rows: id, customer, product, quantity, date, region.
HAND_ROWS = [
    ("T001", "C001", product("P01", "Laptop", "999.99"), 2, "2023-01-15T10:00:00Z", "North"),
    ("T002", None, product("P04", "Keyboard", "49.99"), 1, "2023-02-01", "South"),
    ("T003", "C002", product("P04", "Keyboard", "49.99"), -3, "15/01/2023", "North"),
    ("T004", "C001", product("P08", "USB Drive", "15.99"), 1500, "03/04/2023", "East"),
    ("T005", "C003", product("P01", "Laptop", "999.99"), -200, "2023 02 20", "West"),
    ("T006", "C003", product("P20", "Cable", "n/a"), 1, "2023-03-05", "East"),
    ("T007", "C004", product("P21", "Sticker", "0"), 5, None, "South"),
    ("T008", "C004", None, 1, "not a date", None),
    ("T001", "C005", product("P04", "Keyboard", "44.99"), 1, "20 23-07-22", "North"),
    (None, "C005", product("P08", "USB Drive", "15.99"), 0, "2023-07-22T23:30:00-05:00", "West"),
]


def hand_raw(spark):
    return spark.createDataFrame(HAND_ROWS, RAW_RECORD)


def landed(rows, src_file="inbound/a.json", start=None):
    """Attach src_file and increasing ingested_at to record tuples."""
    start = start or dt.datetime(2023, 8, 1, 9, 0, 0)
    return [r + (src_file, start + dt.timedelta(minutes=i)) for i, r in enumerate(rows)]


def valid_rows(n=12, prefix="T1", day=1):
    """Rows with unique ids, consistent products and storable values."""
    out = []
    for i in range(n):
        pid = f"P{i % 3:02d}"
        out.append(
            (
                f"{prefix}{i:03d}",
                None if i % 5 == 0 else f"C{i % 4:03d}",
                product(pid, f"Item {pid}", f"{10 + i % 3}.50"),
                (i % 7) - 2,
                f"2023-0{1 + i % 3}-{day:02d}T00:00:00Z",
                ["North", "South", "East"][i % 3],
            )
        )
    return out
