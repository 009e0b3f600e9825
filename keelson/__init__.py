"""keelson: message-feed matching, versioned Parquet tables and file ingest on Apache Spark.

The package is a set of functions that take and return Spark DataFrames.  Batch jobs,
Structured Streaming jobs and table-change jobs share the same transforms, so a query that
runs as a backfill over whole tables gives the same rows as its streaming form.

Subpackages
-----------
sources     readers for message feeds, landed files and a message broker
functions   column expressions: payload decoding and validation, time bucketing, names
operators   reusable relational building blocks: the time-banded interval join, dedup
tables      versioned Parquet tables: create, append, update, merge, history, restore,
            clustering, vacuum, detail, catalog helpers
plans       the batch queries built from those pieces
streaming   Structured Streaming jobs: archives, match counts, landing and upsert flows
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
