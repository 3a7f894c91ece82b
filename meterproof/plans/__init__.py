"""Predefined pipelines over a folder of Parquet tables: ``plan(spark, data_dir)`` returns a DataFrame.

A plan only wires sources, operators and jobs together. Days and rules are keyword arguments. Plans that
write output take ``out_dir``, which defaults to a new folder under ``spark.checkpoint.dir``.
"""
