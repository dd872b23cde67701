"""Runnable queries and jobs over a folder of tables.

Every public function here takes ``(spark, root)``, where ``root`` is a folder
holding the tables as ``<name>.parquet``, and returns a DataFrame.
"""
