"""attemptflow: weekly reporting on learners' exercise attempts, built on Spark.

The library loads weekly batches of attempts from an HTTP JSON API into a
partitioned raw table, keeps weekly, per-learner and per-type summaries,
makes re-runs safe by replacing whole partitions, checks data before it is
published and exports dated CSV files. Every step is an ordinary Spark
DataFrame or Spark SQL plan.

Sub-packages:

* ``functions`` - column expressions: week bounds, correctness coercion,
  timestamp parsing, check truthiness.
* ``sources`` - reading stored tables and API responses, the HTTP data source.
* ``operators`` - DataFrame-in, DataFrame-out reports, profiles and checks.
* ``sinks`` - the table store (partition replace, snapshot replace, upsert)
  and CSV export.
* ``plans`` - composite jobs: weekly load, configured reports, gated load,
  backfills, readiness checks, user SQL.
* ``streaming`` - Structured Streaming versions of ingest and summaries.
"""

__version__ = "0.1.0"
