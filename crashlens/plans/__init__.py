"""Jobs: each reads tables from a data folder and returns a DataFrame.

A data folder holds one Parquet table per name, ``<folder>/<name>.parquet``.
"""
