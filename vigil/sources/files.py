"""File sources and sinks: RFC 4180 CSV in and out, sorted exports, table publishing.

CSV conventions: UTF-8, a header row, ``"`` as both quote and escape (RFC 4180),
fields with separators, quotes or line breaks quoted, NULL as an empty field, naive
timestamps as ``yyyy-MM-dd HH:mm:ss`` with up to six fraction digits.  Only empty
fields are NULL; texts such as ``None`` or ``NA`` stay text.
"""

from __future__ import annotations

import csv
import json
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_WRITE_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
TIMESTAMP_READ_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
CORRUPT = "_corrupt_record"
# Quoted empty fields ("") are read as this marker and turned back into empty
# strings, so that only truly empty fields become NULL.
EMPTY_MARK = "\u0000vigil-empty\u0000"

#: Fields that are read beyond those of the header.
SPARE_FIELDS = 8

#: Quoted line breaks keep a reader from splitting a file, so files that are written here stay small.
RECORDS_PER_FILE = 500_000

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "encoding": "UTF-8",
    "timestampNTZFormat": TIMESTAMP_WRITE_FORMAT,
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV part files with a header in each, replacing the folder's contents."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).option("quoteAll", "false").option("maxRecordsPerFile", RECORDS_PER_FILE).csv(path)


def _unmark_empty(df: DataFrame, schema: T.StructType) -> DataFrame:
    cols = [
        F.when(F.col(f"`{f.name}`") == EMPTY_MARK, F.lit("")).otherwise(F.col(f"`{f.name}`")).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`")
        for f in schema.fields
    ]
    return df.select(*cols, *[c for c in df.columns if c not in schema.fieldNames()])


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by ``write_csv`` back with a declared schema (no inference)."""
    opts = dict(CSV_OPTIONS, timestampNTZFormat=TIMESTAMP_READ_FORMAT, multiLine="true", mode="FAILFAST",
                emptyValue=EMPTY_MARK)
    return _unmark_empty(spark.read.schema(schema).options(**opts).csv(path), schema)


def _valid(raw: F.Column, dtype: T.DataType) -> tuple[F.Column, F.Column]:
    """(typed value, parse failure) for one CSV field read as text."""
    if isinstance(dtype, T.StringType):
        return raw, F.lit(False)
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        ok = raw.rlike(r"^[+-]?[0-9]+$")
        typed = F.when(ok, raw.try_cast(dtype))
    elif isinstance(dtype, T.DoubleType):
        ok = raw.rlike(r"^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)$")
        typed = F.when(ok, raw.try_cast(dtype))
    elif isinstance(dtype, T.DecimalType):
        ok = raw.rlike(rf"^[+-]?[0-9]+(\.[0-9]{{1,{dtype.scale}}})?$")
        typed = F.when(ok, raw.try_cast(dtype))
    elif isinstance(dtype, T.TimestampNTZType):
        ok = raw.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$")
        typed = F.when(ok, raw.try_cast(dtype))
    elif isinstance(dtype, T.DateType):
        ok = raw.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
        typed = F.when(ok, F.try_to_date(raw, F.lit("yyyy-MM-dd")))
    else:
        typed = raw.try_cast(dtype)
        ok = typed.isNotNull()
    failed = raw.isNotNull() & (~F.coalesce(ok, F.lit(False)) | typed.isNull())
    return typed, failed


def _header(spark: SparkSession, path: str) -> tuple[str, ...]:
    """The column names in the first line of a CSV file; none for an empty file."""
    fs, target, jvm = _fs(spark, path)
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(spark.sparkContext._jsc.hadoopConfiguration()).getCodec(target)
    stream = fs.open(target)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8"))
    line = reader.readLine()
    reader.close()
    return tuple(next(csv.reader([line.removeprefix("\ufeff")]), ())) if line else ()


def _files_of_lines(spark: SparkSession, files: list[str]) -> set[str]:
    """The files in which every record is one line, so that several tasks can share a file."""
    quotes = F.char_length("value") - F.char_length(F.replace("value", F.lit('"'), F.lit("")))
    per_file = spark.read.text(files).groupBy(F.input_file_name().alias("file")).agg(F.max(quotes % 2).alias("open"))
    return {row["file"] for row in per_file.where("open = 0").collect()}


def _read_layout(spark: SparkSession, paths: list[str], width: int, lines: bool) -> DataFrame:
    """The fields ``_0, _1, ...`` of each record as text, and the record as it stands in the file as ``raw_line``.

    The reader hands out the original text of a record only if its fields don't fit the
    schema, so the schema has some fields more than the header.  Only for a record with
    exactly ``SPARE_FIELDS`` too many is the text put together again from its fields.
    ``lines`` says that no record holds a line break.
    """
    schema = T.StructType([T.StructField(name, T.StringType()) for name in [*(f"_{i}" for i in range(width + SPARE_FIELDS)), CORRUPT]])
    opts = dict(CSV_OPTIONS, multiLine=str(not lines).lower(), mode="PERMISSIVE", columnNameOfCorruptRecord=CORRUPT, emptyValue=EMPTY_MARK,
                columnPruning="false")
    opts.pop("timestampNTZFormat")
    rows = _unmark_empty(spark.read.schema(schema).options(**opts).csv(paths), schema)
    fields = F.to_csv(F.struct(*(f"_{i}" for i in range(width + SPARE_FIELDS))), {"quote": '"', "escape": '"'})
    return rows.withColumn("raw_line", F.coalesce(CORRUPT, fields)).withColumn("_too_many", F.col(CORRUPT).isNull())


def ingest_csv_layouts(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: T.StructType,
    nan_to_null: Sequence[str] = (),
    optional: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame, dict[str, list[str]]]:
    """Parse CSV files whose columns may differ; return (typed rows, quarantined lines, rejected files).

    Every value lands in the column that its own file's header names; other columns are
    ignored, and ``optional`` ones that a file lacks are NULL.  A file without any other
    column is left out as a whole and listed with the names that it lacks.

    Fields are first read as text, so nothing is inferred or silently rounded; each
    field is then checked against its declared type (integers must be integral,
    decimals may not carry more places than the scale, timestamps must match the
    format).  A line with the wrong number of fields, or any field that does not
    parse, goes to the quarantine with its original text (``raw_line``) and a ``reason``.
    ``nan_to_null`` names double columns whose NaN becomes NULL.
    """
    files = spark.read.text(path if isinstance(path, str) else list(path)).inputFiles()
    with ThreadPoolExecutor(16) as pool:
        headers = list(pool.map(lambda file: _header(spark, file), files))
    of_lines = _files_of_lines(spark, files) if files else set()
    layouts: dict[tuple[tuple[str, ...], bool], list[str]] = {}
    rejected = {}
    for file, header in zip(files, headers, strict=True):
        missing = [name for name in schema.fieldNames() if name not in header and name not in optional]
        if header and missing:
            rejected[file] = missing
        elif header:
            layouts.setdefault((header, file in of_lines), []).append(file)

    parsed = []
    for (header, lines), paths in layouts.items():
        rows = _read_layout(spark, paths, len(header), lines)
        typed, failures = [], []
        for field in schema.fields:
            text = F.col(f"_{header.index(field.name)}") if field.name in header else F.lit(None).cast("string")
            value, failed = _valid(text, field.dataType)
            if field.name in nan_to_null:
                value = F.nanvl(value, F.lit(None).cast("double"))
            typed.append(value.cast(field.dataType).alias(field.name))
            failures.append(F.when(failed, F.lit(field.name)))
        unquoted = F.regexp_replace("raw_line", '"[^"]*"', "")
        n_fields = F.char_length(unquoted) - F.char_length(F.replace(unquoted, F.lit(","), F.lit(""))) + 1
        bad = F.concat_ws(",", *failures)
        reason = F.when(F.col("_too_many") | (n_fields != len(header)), F.lit("field count")).when(bad != "", F.concat(F.lit("bad value: "), bad))
        parsed.append(rows.select(F.struct(*typed).alias("row"), "raw_line", reason.alias("reason")))
    if not parsed:
        return spark.createDataFrame([], schema), spark.createDataFrame([], "raw_line string, reason string"), rejected
    every = reduce(DataFrame.union, parsed)
    return every.where("reason IS NULL").select("row.*"), every.where("reason IS NOT NULL").select("raw_line", "reason"), rejected


def ingest_csv(
    spark: SparkSession, path: str | Sequence[str], schema: T.StructType, nan_to_null: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """``ingest_csv_layouts`` for files that must all have every column: a missing one is an error."""
    good, bad, rejected = ingest_csv_layouts(spark, path, schema, nan_to_null)
    if rejected:
        raise ValueError(f"columns missing from the header: {rejected}")
    return good, bad


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet, replacing the previous contents of ``path``."""
    df.write.mode("overwrite").parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Replace a small text file by writing a sibling and renaming it over the old one.

    The rename overwrites, so at every moment either the old or the new text is readable.
    """
    fs, target, jvm = _fs(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        fs.makeQualified(target).toUri(), spark.sparkContext._jsc.hadoopConfiguration()
    )
    files.rename(fs.makeQualified(tmp), fs.makeQualified(target), options)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Contents of a small text file, or None when it does not exist."""
    fs, target, jvm = _fs(spark, path)
    if not fs.exists(target):
        return None
    stream = fs.open(target)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def publish_tables(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> dict[str, str]:
    """Write several tables as one version and switch readers to it only when all are written.

    Each run writes under ``{root}/versions/{id}/{name}``; the pointer file
    ``{root}/CURRENT`` (JSON: version id and table paths) is replaced by rename only
    after every table is complete, so a failed or stopped run leaves the previous
    version whole and readable.  Returns the published table paths.
    """
    version = uuid.uuid4().hex
    paths = {name: f"{root}/versions/{version}/{name}" for name in tables}
    for name, df in tables.items():
        write_table(df, paths[name])
    write_text_atomically(spark, f"{root}/CURRENT", json.dumps({"version": version, "tables": paths}))
    return paths


def current_tables(spark: SparkSession, root: str) -> dict[str, str]:
    """Table paths of the last complete version published under ``root`` (empty if none)."""
    text = read_text(spark, f"{root}/CURRENT")
    return json.loads(text)["tables"] if text else {}
