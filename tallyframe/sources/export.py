"""Publishing stored summaries as single-file CSV exports under stable names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from tallyframe.sources.files import scan_csv, sink_csv

EXPORT_SCHEMA = StructType(
    [StructField("name", StringType()), StructField("exported", BooleanType()), StructField("row_count", LongType())]
)


def export_results(spark: SparkSession, names: Sequence[str], src: str, dest: str) -> DataFrame:
    """Exports ``src/<name>`` (a Parquet summary in any number of parts) to ``dest/<name>``.

    Each export is a folder with one CSV part and a header, NULL as an empty field, and
    replaces any older export of that name. Absent summaries are reported, not raised. The
    stored summaries are only read. Returns ``(name, exported, row_count)`` per name, the
    count taken from the export as written.
    """
    rows = []
    for name in names:
        try:
            stored = spark.read.parquet(f"{src.rstrip('/')}/{name}")
        except AnalysisException:
            rows.append((name, False, None))
            continue
        target = f"{dest.rstrip('/')}/{name}"
        # Text options keep edge blanks, without which labels such as '1' and '1 ' look alike.
        sink_csv(stored, target, single_part=True, text=True)
        written = scan_csv(spark, target).count()
        rows.append((name, True, written))
    return spark.createDataFrame(rows, EXPORT_SCHEMA)
