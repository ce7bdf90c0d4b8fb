"""Jobs and reports for the passenger dataset, built from the generic operators.

``run_*`` functions are jobs that take input and output paths. The other public functions take a SparkSession and a data
directory and return a DataFrame; any intermediate output goes to a new directory under ``spark.checkpoint.dir``.
Each ``*_sql`` module is a DuckDB SQL reference implementation of its sibling, used as an independent check in tests.
"""
