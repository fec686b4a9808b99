"""Jobs over a folder of stored tables. Each public job takes ``(spark, tables_dir)``
and returns a lazy DataFrame; reference SQL beside a job states the same result
for DuckDB over the same tables."""
