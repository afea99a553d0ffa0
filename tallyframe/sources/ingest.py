"""Landing monthly sources into one table partitioned by ``period``.

Months are read one by one (a plain multi-path read fails when a column is ``double`` in one
file and ``bigint`` in another), their column names lower-cased and their columns cast to the
widest type per name, so that no value is cut. Every period has its own partition folder: only
the periods named are written, also when a month has no rows, and no other folder is touched.
Months that landed with a narrower type are widened when the table is read.

A period counts as landed once its folder holds the success marker that Spark writes last. Until
then readers leave it out, and an incremental load lands it again.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, StringType, StructField, StructType

from tallyframe.operators.columns import normalize_names

PERIOD = "period"
# Numeric types from narrow to wide.
_WIDTH = {"byte": 0, "short": 1, "integer": 2, "long": 3, "float": 4, "double": 5}


class MissingSourceError(FileNotFoundError):
    """Raised before anything is written when requested sources cannot be read."""


def sources_for_periods(template: str, periods: Sequence[str]) -> dict[str, str]:
    """Expands a path template with a ``{period}`` placeholder (``yyyy-MM``) over ``periods``.

    ``sources_for_periods("raw/yellow_tripdata_{period}.parquet", ["2026-01"])`` gives
    ``{"2026-01": "raw/yellow_tripdata_2026-01.parquet"}``. A repeated period is kept once.
    """
    return {p: template.format(period=p) for p in dict.fromkeys(periods)}


def _read_table(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def read_sources(spark: SparkSession, sources: Mapping[str, str]) -> dict[str, DataFrame]:
    """Opens every source (footers only); raises one error naming every unreadable period."""
    frames, missing = {}, []
    for period, path in sources.items():
        df = _read_table(spark, path)
        if df is None:
            missing.append(f"{period} ({path})")
        else:
            frames[period] = normalize_names(df)
    if missing:
        raise MissingSourceError("missing sources: " + ", ".join(missing))
    return frames


def wider_type(left: DataType, right: DataType) -> DataType:
    """A type that holds the values of both: the wider number, else text."""
    if left == right:
        return left
    widths = [_WIDTH.get(t.typeName(), -1) for t in (left, right)]
    if min(widths) < 0:
        return StringType()
    if _WIDTH["float"] in widths and 0 <= min(widths) < _WIDTH["float"]:
        return DoubleType()
    return left if widths[0] > widths[1] else right


def unified_types(schemas: Sequence[StructType]) -> dict[str, DataType]:
    """One type per column name, wide enough for every schema that has the column."""
    chosen: dict[str, DataType] = {}
    for schema in schemas:
        for f in schema.fields:
            chosen[f.name] = wider_type(chosen.get(f.name, f.dataType), f.dataType)
    return chosen


def finished_periods(spark: SparkSession, table_path: str) -> dict[str, str]:
    """The folder of every period in the table whose write has finished, in order of period."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    marks = hadoop.Path(f"{table_path.rstrip('/')}/{PERIOD}=*/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks) or []
    folders = [mark.getPath().getParent() for mark in found]
    return dict(sorted((folder.getName().removeprefix(f"{PERIOD}="), folder.toString()) for folder in folders))


def _landed_schemas(spark: SparkSession, table_path: str) -> dict[str, StructType]:
    """The schema of every finished period's folder, from one footer each."""
    return {folder: spark.read.parquet(folder).schema for folder in finished_periods(spark, table_path).values()}


def read_landed(spark: SparkSession, table_path: str) -> DataFrame:
    """All finished periods with every column that any of them has, in its widest type.

    Periods with the same schema are read by one scan, so a table whose months agree is one scan.
    A table landed by a stream has a log of finished files instead, which Spark's reader follows.
    """
    log = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table_path.rstrip('/')}/_spark_metadata")
    if log.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(log):
        return spark.read.parquet(table_path)
    schemas = _landed_schemas(spark, table_path)
    if not schemas:
        raise MissingSourceError(f"no finished period in {table_path}")
    types = unified_types(list(schemas.values()))
    alike: dict[str, list[str]] = {}
    for folder, schema in schemas.items():
        alike.setdefault(schema.json(), []).append(folder)
    scans = []
    for folders in alike.values():
        stored = schemas[folders[0]]
        schema = StructType([*stored.fields, StructField(PERIOD, StringType())])
        scan = spark.read.schema(schema).option("basePath", table_path).parquet(*folders)
        held = set(stored.names)
        columns = [(F.col(name) if name in held else F.lit(None)).cast(kind).alias(name) for name, kind in types.items()]
        scans.append(scan.select(*columns, PERIOD))
    return reduce(DataFrame.unionByName, scans)


def ingest_periods(
    spark: SparkSession, sources: Mapping[str, str], table_path: str, prepare: Callable[[DataFrame], DataFrame] = lambda df: df
) -> list[str]:
    """Lands ``sources`` (period -> path) into ``table_path``, replacing only those periods.

    Every source is opened before anything is written, so a missing month fails the job with
    the table untouched. ``prepare`` may adapt a source after its names are lower-cased. A stop
    leaves the periods that were not named as they were. Returns the periods landed.
    """
    if not sources:
        return []
    frames = {period: prepare(df).drop(PERIOD) for period, df in read_sources(spark, sources).items()}
    landed = _landed_schemas(spark, table_path)
    types = unified_types([*landed.values(), *(df.schema for df in frames.values())])
    for period, df in frames.items():
        columns = [F.col(name).cast(types[name]).alias(name) for name in df.columns]
        df.select(*columns).write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/{PERIOD}={period}")
    return list(sources)


def ingest_new_periods(spark: SparkSession, sources: Mapping[str, str], table_path: str) -> list[str]:
    """Lands only the periods the table does not hold yet; returns the periods landed.

    A period whose write did not finish is landed again, so a restart after a stop lands each
    month once and leaves months already present, with or without rows, as they were.
    """
    present = finished_periods(spark, table_path)
    return ingest_periods(spark, {p: path for p, path in sources.items() if p not in present}, table_path)


def period_totals(spark: SparkSession, table_path: str, amount: str = "fare_amount") -> DataFrame:
    """Per landed period: rows stored and the sum of non-NULL ``amount``."""
    table = read_landed(spark, table_path)
    return table.groupBy(PERIOD).agg(
        F.count(F.lit(1)).alias("row_count"), F.sum(F.col(amount).cast("double")).alias("fare_total")
    )
