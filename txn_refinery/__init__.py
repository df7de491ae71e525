"""Refine card-payment records through bronze, silver and gold lake layers on Spark.

The package is a library of composable DataFrame functions:

* ``functions``  column expressions: masks, parsers, normalisers, validators, generators.
* ``operators``  DataFrame -> DataFrame steps: quality checks, summaries, de-duplication,
  sketches, windows, customer analytics.
* ``sources``    readers and writers for landed JSON, Parquet tables and the batch-file parser.
* ``plans``      whole jobs over a folder of input tables (silver, gold, audit, reports).
* ``streaming``  Structured Streaming jobs over a landing folder.

The caller owns the ``SparkSession``; only readers, writers and jobs trigger actions.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
