"""Entry points for all jobs and analyses. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the input tables as ``<name>.parquet``. Queries that write output use a new directory under
``spark.checkpoint.dir`` and return the data read back from it. To write to your own tables, call the
underlying job in ``ranktide.plans`` or ``ranktide.streaming`` directly.

Each module has a companion ``_sql`` module with reference implementations in plain DuckDB SQL. The tests
validate the Spark results against them.
"""
