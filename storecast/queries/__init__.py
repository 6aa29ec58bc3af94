"""Predefined queries and jobs over a data directory, each a function of ``(spark, data_dir)``.

Functions that write results also accept an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Where a result can be expressed in SQL, a ``*_SQL`` constant next to the
function provides a DuckDB reference implementation, written for clarity rather than scale. The
tests compare each function's output with its reference SQL.
"""
