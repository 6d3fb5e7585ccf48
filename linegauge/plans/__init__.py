"""Built-in queries, grouped by subject area. Each is a function `(spark, data_dir) -> DataFrame`.

`data_dir` contains the input tables (see `linegauge.sources.tables`). A query that writes tables or
runs streams uses a new directory under `spark.checkpoint.dir` and returns the data it wrote. The
`.sql` files next to the queries define the same results in plain DuckDB SQL; the tests compare the two.
"""
