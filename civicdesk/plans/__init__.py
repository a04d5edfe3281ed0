"""Predefined queries over a data directory. Each is a function of ``(spark, data_dir)`` that returns a DataFrame.

Queries that publish tables write them to a new directory under ``spark.checkpoint.dir`` and read their
results back from it. To choose the output locations, call ``jobs`` and ``streaming`` directly.
"""
