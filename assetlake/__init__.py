"""Crypto-asset analytics warehouse jobs on Spark.

The package turns raw market feeds (prices, bars, live snapshots) and
precomputed analytics feeds (grades, signals, forecasts, social statistics)
into published datasets: current and historical trader, investor and combined
hubs, a live info hub with leaderboards, and daily and hourly chart series.

Layout:

- ``sources``   declared feed schemas, validated readers, stored-table sinks
- ``functions`` column expressions (rounding, changes, link and JSON cleaning)
- ``operators`` table-level building blocks (latest snapshot with lags,
                 join folds, nesting, key rejection, quality checks)
- ``plans``     feature tables and the published datasets built from them
- ``streaming`` Structured Streaming jobs that keep stored tables current
- ``jobs``      ``(spark, root)`` entry points that read a feed folder
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming", "jobs"]
