"""Built-in jobs that run on the stored tables.

Every job takes a SparkSession and the input data directory, and returns a DataFrame. Jobs that
write output accept an optional ``work_dir``. Reusing one resumes from or overwrites its contents;
omitting it creates a new directory under spark.checkpoint.dir. Each job module has a companion
``_sql`` module with equivalent DuckDB reference queries for the tests.
"""
