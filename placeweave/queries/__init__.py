"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

They run the operators and jobs with standard parameters. Any data they write goes to a new directory under
``spark.checkpoint.dir``. The files in ``sql/`` provide plain DuckDB SQL equivalents for some of them.
"""
