"""Named queries: functions that take a Spark session and a data directory and return one DataFrame.

Queries that run a full job also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each module has a companion ``*_sql`` module with reference implementations in plain
DuckDB SQL, written for clarity rather than speed. The tests compare the two.
"""
