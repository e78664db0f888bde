"""Predefined jobs over a directory of tables, each a function of ``(spark, data_dir)``.

They apply the operators to the tables in :mod:`sinkready.plans.tables` and serve as templates for
jobs on other tables. Jobs that write data also accept ``output``, which defaults to a new directory
under ``spark.checkpoint.dir``.

Each module has a companion ``<module>_sql`` that defines its jobs' expected results in DuckDB SQL.
"""
