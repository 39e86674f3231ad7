"""Queries and jobs.

Each query function takes ``(spark, data_dir)``: the folder holding the raw
input tables as Parquet (``alert_lines.parquet`` and so on).  It returns a
lazy DataFrame.  Job functions run the same plans and write their outputs.
"""
