"""Named reports and jobs over a folder of tables (``<folder>/<table>.parquet``).

Each report is a function of ``(spark, tables_dir)`` that returns a DataFrame. Reports that
write data put it under the session's shared checkpoint folder (``spark.checkpoint.dir``).
"""
