"""tallyframe: report tables from trip records, labelled posts and review feeds on Spark.

The library is a set of pure functions over Spark DataFrames:

* ``tallyframe.functions`` builds Column expressions (value bands, time parts, text cleaning).
* ``tallyframe.operators`` turns DataFrames into summaries, profiles, rankings, graphs and models.
* ``tallyframe.sources`` reads and writes Parquet, CSV and JSON Lines, lands monthly sources
  and publishes exports.
* ``tallyframe.plans`` wires the operators into named reports and jobs over a folder of tables.
* ``tallyframe.streaming`` keeps summaries and landed tables current while files arrive.

The caller owns the SparkSession; nothing here changes its settings.
"""

__version__ = "0.1.0"
