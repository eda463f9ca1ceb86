"""Inbound JSON sale records.

Lines are parsed with ``try_parse_json`` into a VARIANT, which keeps the JSON
type of every field. That lets one pass decide, per line, whether it is an
object (a record), valid JSON of another kind, blank or malformed, and read
each field under the fixed record schema: text fields only from JSON strings,
``product`` only from an object, ``price`` from a string or number, and
``quantity`` from a whole number or a number-like text with zero fraction.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.schemas import RAW_RECORD, RECORD_FIELDS
from tillroll.sources.tables import hadoop_path

_TEXT_FIELDS = ["transaction_id", "customer_id", "date", "region"]


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _string(node: Column) -> Column:
    """The text of a JSON string; null for anything else."""
    return F.when(_kind(node) == "STRING", F.variant_get(node, "$", "string"))


_NUMBER_KINDS = r"^(DECIMAL|BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT)"


def _scalar_text(node: Column) -> Column:
    """A JSON string as is, or a JSON number as the text of its value; null
    for anything else."""
    kind = _kind(node)
    return F.when((kind == "STRING") | kind.rlike(_NUMBER_KINDS), F.variant_get(node, "$", "string"))


def _quantity(node: Column) -> Column:
    number = F.trim(F.try_variant_get(node, "$", "string")).try_cast("decimal(38,27)")
    return F.when(number == F.floor(number), number.try_cast("int"))


def _members(v: Column, names: list[str]) -> Column:
    """The JSON values under ``names`` of an object, found in one pass; null for anything else."""
    return F.try_variant_get(v, "$", f"struct<{', '.join(f'{name}: variant' for name in names)}>")


def _product(node: Column) -> Column:
    found = _members(node, ["id", "name", "category", "price"])
    texts = [_string(found[name]).alias(name) for name in ("id", "name", "category")]
    return F.when(found.isNotNull(), F.struct(*texts, _scalar_text(found["price"]).alias("price")))


def parse_line(body: Column) -> Column:
    """The line's JSON value, or null unless the whole line is one value.

    The parser stops after the first value of a text, so the line is parsed as
    the first element of an array that ends in a marker: anything after the
    value breaks the array or moves the marker. The marker is the line's own hash,
    which a line cannot hold.
    """
    end = F.sha2(body, 256)
    row = F.try_parse_json(F.concat(F.lit("["), body, F.lit(',"'), end, F.lit('"]')))
    whole = (F.try_variant_get(row, "$[1]", "string") == end) & F.variant_get(row, "$[2]", "variant").isNull()
    return F.when(whole, F.variant_get(row, "$[0]", "variant"))


def allow_repeated_names(spark: SparkSession) -> None:
    """Let the session parse objects that repeat a name; the last value counts.

    Spark refuses them by default, and looks at this setting when a query runs.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _parsed(lines: DataFrame, body: str) -> DataFrame:
    allow_repeated_names(lines.sparkSession)
    return lines.withColumn("_v", parse_line(F.col(body)))


def _is_object(v: Column) -> Column:
    return F.coalesce(_kind(v).startswith("OBJECT"), F.lit(False))


def records_from_variant(v: Column) -> list[Column]:
    """The six record fields of a parsed JSON object, in record order."""
    found = _members(v, RECORD_FIELDS)
    fields = {name: _string(found[name]) for name in _TEXT_FIELDS}
    fields["product"] = _product(found["product"])
    fields["quantity"] = _quantity(found["quantity"])
    return [fields[name].cast(RAW_RECORD[name].dataType).alias(name) for name in RECORD_FIELDS]


def read_sales_json(lines: DataFrame, body: str = "body", keep_before=(), keep_after=()) -> DataFrame:
    """Parse JSON lines into nested sale records; non-object lines give no row.

    ``keep_before`` and ``keep_after`` name columns of ``lines`` to carry
    around the six record fields.
    """
    parsed = _parsed(lines, body)
    return parsed.where(_is_object(F.col("_v"))).select(
        *[F.col(c) for c in keep_before], *records_from_variant(F.col("_v")), *[F.col(c) for c in keep_after]
    )


def line_reason(body: Column, v: Column) -> Column:
    """Why a line is not a record: blank, not_object or malformed; null if it is one."""
    return (
        F.when(F.trim(F.regexp_replace(body, r"\s+", " ")) == "", F.lit("blank"))
        .when(v.isNull(), F.lit("malformed"))
        .when(~_is_object(v), F.lit("not_object"))
    )


def quarantine_malformed_json(lines: DataFrame, body: str = "body", keep=()) -> DataFrame:
    """Lines that are not JSON objects, with the reason."""
    parsed = _parsed(lines, body)
    reason = line_reason(F.col(body), F.col("_v"))
    return parsed.select(*[F.col(c) for c in keep], F.col(body), reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def _file_name(spark: SparkSession, folder: str) -> Column:
    """The path of a row's file below ``folder``."""
    start = hadoop_path(spark, folder)[1].toUri().getPath().rstrip("/")
    return F.regexp_replace(F.url_decode("_metadata.file_path"), f"^.*?{re.escape(start)}/+", "")


def read_line_files(spark: SparkSession, folder: str) -> DataFrame:
    """(file_name, body, arrived_at) for every line of the files under ``folder``;
    ``arrived_at`` is when the file was last modified."""
    lines = spark.read.option("recursiveFileLookup", True).text(folder, lineSep="\n")
    arrived = F.col("_metadata.file_modification_time").cast("timestamp_ntz")
    return lines.select(_file_name(spark, folder).alias("file_name"), F.col("value").alias("body"), arrived.alias("arrived_at"))


def read_array_files(spark: SparkSession, folder: str) -> DataFrame:
    """(src_file, array) for every file under ``folder``: the JSON array that the
    file holds, or null if it is not one complete array.

    Whether an array is complete shows only at its end, so a file is read by one
    task; large inputs should arrive as many files.
    """
    allow_repeated_names(spark)
    files = spark.read.option("recursiveFileLookup", True).text(folder, wholetext=True)
    parsed = files.select(_file_name(spark, folder).alias("src_file"), parse_line(F.col("value")).alias("v"))
    return parsed.select("src_file", F.when(_kind(F.col("v")).startswith("ARRAY"), F.col("v")).alias("array"))


def array_records(files: DataFrame) -> DataFrame:
    """The record fields and ``src_file`` of every object in the files' arrays."""
    elements = files.select("src_file", F.explode(F.col("array").cast("array<variant>")).alias("_v"))
    return elements.where(_is_object(F.col("_v"))).select(*records_from_variant(F.col("_v")), "src_file")


def read_json_files(spark, paths, array_files: bool = False) -> DataFrame:
    """Read files of sale records with the fixed record schema.

    JSON Lines by default, which Spark splits across tasks. With
    ``array_files``, each file holds one JSON array of records and is read
    whole by one task, so large inputs should arrive as many files.
    """
    reader = spark.read.schema(RAW_RECORD)
    if array_files:
        reader = reader.option("multiLine", True)
    return reader.json(paths)


def write_json_lines(records: DataFrame, path: str) -> None:
    """Write records as JSON Lines, nested, with null fields written out."""
    records.select(*RECORD_FIELDS).write.mode("errorifexists").option("ignoreNullFields", False).json(path)
