"""Retail purchase analytics on Spark.

The library turns a raw purchase log, an article catalogue and a customer
register into a validated star schema and answers sales, customer and
product questions over it.  Every job is a DataFrame plan: functions take
DataFrames (or a session and a data folder) and return DataFrames, so Spark
plans, partitions and shuffles the work.

Sub-packages:

* ``functions`` - column expressions (calendar keys, safe division, sampling hash)
* ``sources``   - readers and writers (Parquet, CSV, JDBC, warehouse tables)
* ``operators`` - building blocks: cleansing, dimensions, quality checks, subsets
* ``plans``     - reports, measures, the star build and the load jobs
* ``streaming`` - incremental jobs over the purchase log as it lands
* ``jobs``      - one callable per job taking ``(spark, data_dir)``
"""

__version__ = "0.1.0"
