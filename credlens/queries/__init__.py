"""Predefined queries that use the study's default parameters.

Each query takes a SparkSession and a table folder path (see ``credlens.sources.table_folder``) and
returns a DataFrame. The folder is treated as read-only: queries that write tables use a scratch
warehouse under ``spark.checkpoint.dir``. To keep the output tables or override parameters, call
the underlying function directly.
"""
