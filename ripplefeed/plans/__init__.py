"""Built-in jobs and reports over a directory of input tables.

Each plan takes `(spark, data_dir)` and returns a DataFrame without modifying the input. Stateful jobs also accept
`work_dir` and resume from their saved state when rerun with the same directory. If it is omitted, they start from
scratch in a new directory under `spark.checkpoint.dir`.

Each module has a companion `*_sql` module with equivalent DuckDB SQL queries, used as a reference in tests.
"""
