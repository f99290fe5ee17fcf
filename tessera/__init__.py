"""tessera: a Spark-native retail sales lakehouse.

Raw order, customer, product and event data is refined through bronze
(typed staging), silver (deduplicated, keyed) and gold (monthly revenue)
layers.  Every step is a DataFrame transformation or a Structured Streaming
query, so the same code runs on a laptop and on a large cluster.

Subpackages:

* ``functions``  -- column expressions (masking, keys, feature rules, time parsing)
* ``operators``  -- reusable DataFrame -> DataFrame steps (staging, dedup,
  merges, type-2 history, metrics, quality checks, ordering, entity resolution)
* ``sources``    -- readers and writers (declared-schema scans, partitioned
  tables with partition-level merges, seeds, the message log)
* ``streaming``  -- event parsing, validation and the landing streams
* ``plans``      -- the jobs a scheduler runs, each a function of
  ``(spark, data_dir)`` returning a DataFrame
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]
