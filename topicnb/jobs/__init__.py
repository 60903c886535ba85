"""Ready-made jobs over a folder of tables, one function per job.

Every job takes ``(spark, data_dir)``: ``data_dir`` holds one Parquet file per
table (``train_lines.parquet``, ``test_lines.parquet``, ``topic_codes.parquet``,
``model_counts.parquet``, ``model_stats.parquet``, ``doc_stream.parquet``).
Jobs that store outputs write them under a new folder of the session's
shared folder and return the stored result.

Where a result can be stated in plain SQL, the module defining the job also
defines a DuckDB query computing it (a constant named after the job, with
``_SQL`` appended), over views named after the tables.
"""
