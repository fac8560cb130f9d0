"""shelfline: product-catalog ETL and analytics on Apache Spark.

The library turns raw catalog exports (CSV files, typed and text-typed
Parquet snapshots) into cleaned, quality-gated, modeled and published
tables. Every step is a DataFrame or Column function built from Spark
built-ins; callers pass the session and all paths.
"""

__version__ = "0.1.0"
