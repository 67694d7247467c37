"""shoplens: real-time shop analytics on Spark.

The package turns a shop's raw app logs and database change feed into the
tables a live dashboard reads (daily active devices, order revenue, coupon
abuse alerts, searchable sale details) and answers the dashboard's requests.
Every job is a function from DataFrames to DataFrames built from Spark's own
operators, so the same code runs as a batch backfill or under Structured
Streaming.

Layout:

* ``functions`` - column expressions (dates, masking, tokens, percents).
* ``sources``   - declared-schema readers, topics, and keyed Parquet tables.
* ``operators`` - the relational work: ingest, decode, activity, orders,
  alerts, sales, search and reports.
* ``plans``     - end-to-end jobs and the named queries over a table folder.
* ``streaming`` - the continuous forms of the jobs, with checkpoints.
"""

__version__ = "0.1.0"
