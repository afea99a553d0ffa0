"""Scans and sinks for Parquet, CSV and JSON Lines.

Writers replace their destination (``mode="overwrite"``). Text CSV options keep embedded
newlines, edge blanks and the difference between NULL and the empty string; JSON Lines keeps
nested lists and structs. Every reader takes an optional explicit schema so a production job
can skip inference passes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# CSV options that keep text exactly: quote with '"', escape a quote by doubling it, keep edge
# blanks, write NULL as an unquoted empty field and the empty string as "".
TEXT_CSV_WRITE = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "quoteAll": "false",
}
# The matching read options; ``multiLine`` lets a quoted field hold newlines (such a file is
# read by one task, so keep it for text exports, not bulk data). The parser hands an unquoted
# empty field over as ``nullValue`` and a quoted "" as ``emptyValue``; with a NUL character as
# ``nullValue`` only the unquoted empty field reads as NULL and "" stays an empty string.
TEXT_CSV_READ = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "nullValue": "\u0000",
    "emptyValue": "",
}
# Microsecond timestamps in CSV, so a round trip changes no value.
CSV_TIMESTAMP_FORMATS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def scan_parquet(spark: SparkSession, *paths: str) -> DataFrame:
    """A Parquet folder, file or glob (several allowed) as one table with the footer's schema."""
    return spark.read.parquet(*paths)


def scan_csv(spark: SparkSession, path: str, text: bool = True, **options: str) -> DataFrame:
    """CSV with a header; every column is text. ``text=True`` applies the lossless text options."""
    opts = dict(TEXT_CSV_READ) if text else {}
    opts.update({k: str(v) for k, v in options.items()})
    return spark.read.options(header="true", inferSchema="false", **opts).csv(path)


def scan_csv_typed(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """CSV with a header and numeric types, inferred unless ``schema`` is given.

    Inference reads integral columns as ``int`` when they fit; counts are widened to
    ``bigint`` so a summary reads back with the type it was written with.
    """
    reader = spark.read.options(header="true", nullValue="", **CSV_TIMESTAMP_FORMATS)
    if schema is not None:
        return reader.schema(schema).csv(path)
    df = reader.option("inferSchema", "true").csv(path)
    widened = {f.name: F.col(f.name).cast("long") for f in df.schema.fields if f.dataType.typeName() == "integer"}
    return df.withColumns(widened) if widened else df


def scan_jsonl(
    spark: SparkSession, path: str, schema: StructType | str | None = None, corrupt_column: str | None = None
) -> DataFrame:
    """JSON Lines, one object per line, with a nested schema inferred from the whole feed.

    With ``corrupt_column`` set, malformed lines are kept whole in that column (their other
    columns NULL) instead of failing the read.
    """
    reader = spark.read.option("mode", "PERMISSIVE").option("samplingRatio", "1.0")
    if corrupt_column:
        reader = reader.option("columnNameOfCorruptRecord", corrupt_column)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def scan_latest(spark: SparkSession, folder: str, suffix: str = ".csv", schema: StructType | str | None = None) -> DataFrame:
    """The most recently modified file named ``*<suffix>`` in ``folder``, read as typed CSV.

    The listing is Spark's ``binaryFile`` source with only ``path`` and ``modificationTime``
    selected, so no file content is read to choose. Equal times go to the greatest path. A
    folder without a match raises ``FileNotFoundError``.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{suffix}")
        .option("recursiveFileLookup", "false")
        .load(folder)
        .select("path", "modificationTime")
    )
    newest = listing.orderBy(F.col("modificationTime").desc(), F.col("path").desc()).limit(1).collect()
    if not newest:
        raise FileNotFoundError(f"no *{suffix} file in {folder}")
    return scan_csv_typed(spark, newest[0]["path"], schema)


def sink_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Replaces the Parquet dataset at ``path``; returns ``path``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def sink_csv(df: DataFrame, path: str, single_part: bool = True, text: bool = False) -> str:
    """Replaces ``path`` with CSV parts that carry a header; NULL is written as an empty field.

    ``single_part`` moves the rows into one task before the write so the folder holds exactly
    one data file. Upstream stages keep their parallelism (``repartition``, not ``coalesce``),
    but the write itself is one task, so use it for summaries and exports, not bulk tables.
    """
    opts = dict(TEXT_CSV_WRITE) if text else {"nullValue": "", "emptyValue": '""'}
    out = df.repartition(1) if single_part else df
    out.write.mode("overwrite").options(header="true", **opts, **CSV_TIMESTAMP_FORMATS).csv(path)
    return path


def sink_jsonl(df: DataFrame, path: str) -> str:
    """Replaces ``path`` with JSON Lines: one object per row, NULL fields omitted."""
    df.write.mode("overwrite").json(path)
    return path
