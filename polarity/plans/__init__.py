"""Runnable jobs: each takes a session and a data folder and returns a DataFrame.

The data folder holds the input tables as ``{name}.parquet``.  Jobs that write
files put them in a fresh folder under ``spark.checkpoint.dir``.  Where a job's
result can be stated in SQL, the SQL sits beside it as a constant named for
what it computes; the tests compare the two.
"""
