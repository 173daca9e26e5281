"""tillroll: preparing and profiling e-commerce order lines on Apache Spark.

The library turns raw purchase order lines (typed tables, landed CSV text or
broker records carrying JSON) into clean, deduplicated, typed rows; fits label
indexes and standard scaling; writes month-partitioned Parquet; and computes the
data-quality, exploration and buyer analytics reports that sit on top of the
clean rows.  Every operator is a DataFrame -> DataFrame function built from
Spark SQL expressions, so Catalyst plans it and executors run it.

Layout:

* ``tillroll.schema``     -- raw and output schemas, keys and defaults
* ``tillroll.functions``  -- Column -> Column helpers (time parsing, text rules)
* ``tillroll.sources``    -- readers: Parquet tables, CSV lines, broker records
* ``tillroll.operators``  -- cleaning, quality, exploration, analytics, features
* ``tillroll.plans``      -- jobs over a folder of tables, one per report
* ``tillroll.streaming``  -- Structured Streaming ingest and aggregates
"""

__version__ = "0.2.0"
