"""episcope: outbreak-surveillance analytics on Spark.

The package cleans raw weekly disease reports, enriches them with census data, derives seasonal
and rolling features, summarises trends and climate correlations, flags unusual case counts, ranks
districts by a weighted outbreak risk score, and trains and evaluates random forests that predict
next-month case surges. Every step is a DataFrame-to-DataFrame function, so jobs compose with
``DataFrame.transform`` into one lazy plan that Catalyst optimises as a whole.

Layout:

- ``functions``: column expressions (parsing, rounding, dates, keys).
- ``sources``: table schemas, readers and writers.
- ``operators``: the building blocks (cleaning, enrichment, profiling, summaries, statistics,
  labels, metrics, features, sampling, models).
- ``plans``: the jobs, composed from operators; each takes ``(spark, data_dir)``.
- ``streaming``: incremental ingest and running monthly totals.
"""

__version__ = "0.1.0"
