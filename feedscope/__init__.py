"""feedscope: product analytics for a social app's feed and messenger logs, on Spark.

The package turns two raw event logs (``feed_actions`` and ``message_actions``) into the
tables a product team reads every day: per-user activity, stored slice metrics, morning
KPI reports, 15-minute anomaly alerts, retention and cohort tables, and experiment
analyses (Welch, Mann-Whitney, Poisson bootstrap, linearization, A/A calibration).

Every job is a function from DataFrames (or table paths) to DataFrames, expressed with
the DataFrame API so that Catalyst prunes columns, pushes filters to the Parquet scan
and plans partial aggregation before every shuffle.

Layout:

* ``feedscope.sources``   - declared schemas, readers, table writers and the outbox store
* ``feedscope.functions`` - column expressions: UTC days and buckets, CTR, rounding,
  p-values and hash-based random draws
* ``feedscope.operators`` - reusable DataFrame operators (aggregates, bands, tests, resampling)
* ``feedscope.plans``     - end-to-end jobs with the signature ``job(spark, data_dir, ...)``
* ``feedscope.streaming`` - Structured Streaming loaders and bucket/alert jobs
"""

__version__ = "0.3.0"
