"""platter: turn flat, messy track exports into a clean relational catalog and analyse it on Spark.

Subpackages
-----------
functions   Column expressions: missing-value tests, flag parsing, name normalisation, text rendering.
sources     Declared schemas, table readers, CSV export parsing, CSV/JDBC sinks, catalog namespaces.
operators   Generic DataFrame -> DataFrame operators: profiling, cleaning, dense keys, dimensions,
            constraint audits, analytics, graph components, models, sketches.
plans       The track-catalog jobs: each takes (spark, data_dir) and returns a DataFrame.
streaming   Structured Streaming jobs over re-fetched observations and landing export files.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
