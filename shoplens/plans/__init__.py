"""End-to-end plans: named queries over a table folder, and the jobs that write tables.

Query functions take ``(spark, root)`` where ``root`` is a folder holding the
raw inputs (``app_logs.parquet``, ``db_changes.parquet``,
``search_requests.parquet``), plus keyword parameters with defaults, and
return a DataFrame. Jobs also write their tables and topics.
"""
