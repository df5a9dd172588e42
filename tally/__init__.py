"""tally: counting and summarizing text, tables and event streams on Spark.

The package is a set of ``DataFrame -> DataFrame`` operators and named jobs:

* ``tally.sources``   readers for text, CSV, JSON Lines and parquet, batch and stream
* ``tally.functions`` column expressions (tokenizers, substring search, buckets,
  random numbers) and the row and vectorized Python functions
* ``tally.operators`` word counts, stop-word and keyword filters, top terms,
  grouped counts, averages and cubes, JSON record and post parsing
* ``tally.streaming`` live tables: publish a streaming result under a name,
  drain it, read it back, keep snapshots
* ``tally.plans``     the named jobs, each ``(spark, folder) -> DataFrame``

No operator collects data to the driver or creates a session; the caller
passes the session in.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
