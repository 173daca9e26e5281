"""Jobs over a folder of Parquet tables: each takes (spark, folder) and returns a DataFrame.

The ``*_SQL`` constants beside each job state the same result in plain SQL over
the tables (as views named after them); the test suite runs them in DuckDB and
compares.
"""
