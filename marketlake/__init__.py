"""marketlake: a Spark-native market-data lake.

Ingests one-minute vendor bars, trade prints and quotes into date-partitioned
Parquet zones, cleans them, and computes bar indicators and trade
microstructure analytics with the DataFrame API, in batch or incrementally
with Structured Streaming.

Layout:
    functions/  column expressions (time bucketing, completeness tests)
    operators/  DataFrame -> DataFrame transforms (cleaning, indicators,
                bars, microstructure, reports, sketches, models)
    sources/    tables, lake zones, catalog, vendor requests and providers
    plans/      jobs over the lake tables: (spark, tables_dir) -> DataFrame
    streaming/  Structured Streaming jobs (foreachBatch upserts, checkpoints)
"""

__version__ = "0.1.0"
