"""Jobs, reports and operators exposed as functions that take `(spark, data_dir)` and return their result.

`data_dir` is a read-only directory of input tables; jobs publish to new tables in the shared directory.
Where a result can be expressed in SQL, the constant below the function holds the equivalent DuckDB query, and the
tests compare the two.
"""
