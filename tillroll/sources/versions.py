"""Stored tables whose content changes, one at a time or several together.

A table is a folder of Parquet files until its content is first replaced. New
content is written to folders beside it, which nobody reads yet. A manifest in the
folder that holds the tables then names the folders of each table that changed, and
the newest finished manifest counts. A stop at any point therefore leaves all old or
all new content, also of several tables. A table laid out by a column can replace
the folders of some values only.

Replaced folders stay for readers that still use them; removing them is left to
whoever owns the tables. One load at a time may change the tables of a folder.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.tables import hadoop_path, path_exists

MANIFEST = "name string, folder string"
# How Spark names the folder of rows without a value.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def _split(path: str) -> tuple[str, str]:
    """The folder that holds the table at ``path``, and the table's name."""
    return os.path.split(path.rstrip("/"))


def _found(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match ``pattern``, in order."""
    fs, path = hadoop_path(spark, pattern)
    return sorted(str(s.getPath()) for s in fs.globStatus(path) or [])


def _listed(spark: SparkSession, base: str) -> dict[str, list[str]]:
    """The folders of each table in ``base`` that was ever replaced."""
    finished = _found(spark, f"{base}/_manifests/*/_SUCCESS")
    folders: dict[str, list[str]] = {}
    if finished:
        for name, folder in spark.read.schema(MANIFEST).json(os.path.dirname(finished[-1])).collect():
            folders.setdefault(name, []).append(folder)
    return folders


def stored_folders(spark: SparkSession, path: str) -> list[str]:
    """The folders with the current content of the table at ``path``, relative to
    the folder that holds the table."""
    base, name = _split(path)
    return _listed(spark, base).get(name, [name])


def read_folders(spark: SparkSession, path: str, folders: list[str]) -> DataFrame:
    """The rows that the table at ``path`` has, or will have, in ``folders``."""
    base, name = _split(path)
    if folders == [name]:
        return spark.read.parquet(path)
    parts = []
    for root in (name, f"{name}.versions"):
        inside = [os.path.join(base, f) for f in folders if f.split("/")[0] == root]
        if inside:
            parts.append(spark.read.option("basePath", os.path.join(base, root)).parquet(*inside).drop("_version"))
    return reduce(DataFrame.unionByName, parts)


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """The current content of the stored table at ``path``."""
    return read_folders(spark, path, stored_folders(spark, path))


def ensure_table(spark: SparkSession, path: str, schema) -> None:
    """Create an empty table with ``schema`` at ``path`` unless one exists."""
    if stored_folders(spark, path) == [_split(path)[1]] and not path_exists(spark, path):
        spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)


def write_version(df: DataFrame, path: str, write: Callable[[str], object] | None = None) -> list[str]:
    """Write new content for the table at ``path`` and return its folders for
    :func:`publish`; until then the table stays as it is.

    ``df`` may read the table. ``write`` may write it to a given folder in a
    layout of its own.
    """
    base, name = _split(path)
    folder = f"{name}.versions/_version=v{uuid.uuid4().hex}"
    (write or df.write.mode("errorifexists").parquet)(os.path.join(base, folder))
    return [folder]


def value_folders(spark: SparkSession, path: str, column: str, folders: list[str]) -> dict[str, str]:
    """The folder for each value of ``column`` among ``folders`` of a table laid out by it."""
    base = _split(path)[0]
    found = {}
    for folder in folders:
        last = folder.rsplit("/", 1)[-1]
        inside = [last] if last.startswith(f"{column}=") else [os.path.basename(p) for p in _found(spark, f"{base}/{folder}/{column}=*")]
        found |= {part: folder if part == last else f"{folder}/{part}" for part in inside}
    return found


def publish(spark: SparkSession, base: str, changed: dict[str, list[str]]) -> None:
    """Give each named table in ``base`` the content of its new folders, all in one step."""
    rows = [(name, folder) for name, folders in (_listed(spark, base) | changed).items() for folder in folders]
    taken = _found(spark, f"{base}/_manifests/*")
    number = int(os.path.basename(taken[-1])) + 1 if taken else 1
    spark.createDataFrame(rows, MANIFEST).coalesce(1).write.mode("errorifexists").json(f"{base}/_manifests/{number:09d}")


def replace_table(df: DataFrame, path: str, write: Callable[[str], object] | None = None) -> None:
    """Replace the content of the table at ``path`` with ``df`` in one step."""
    base, name = _split(path)
    publish(df.sparkSession, base, {name: write_version(df, path, write)})


def write_counted(df: DataFrame, path: str) -> tuple[list[str], int]:
    """:func:`write_version`, with the number of rows written."""
    if df.isEmpty():
        return write_version(df, path), 0
    seen = Observation()
    folders = write_version(df.observe(seen, F.count(F.lit(1)).alias("rows")), path)
    return folders, int(seen.get["rows"])


def append_counted(df: DataFrame, path: str) -> int:
    """Append ``df`` to the table at ``path`` and return the rows written.

    Rows are counted while they are written, without a second pass. File sizes
    follow the data's partitions: a load's batch size is a unit of reporting, not
    of files, since capping files at a batch's rows would turn a large load into a
    flood of tiny files.
    """
    (folder,) = stored_folders(df.sparkSession, path)
    seen = Observation()
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(os.path.join(_split(path)[0], folder))
    return int(seen.get["rows"])
