"""Jobs: read the fleet tables from a folder, run operators, write side tables.

Each job takes ``(spark, base_dir)`` where ``base_dir`` holds one
``<table>.parquet`` per table, and returns the job's result DataFrame.
"""
