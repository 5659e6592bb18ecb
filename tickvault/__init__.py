"""tickvault: a Spark-native ELT engine for cryptocurrency market data.

Raw API responses are landed whole as JSON text in three envelope tables
(catalog, daily market snapshots, per-coin price history).  Staging models
flatten and type them, marts reconcile them into a coin dimension and a daily
price fact, and data checks guard uniqueness, missing values and referential
integrity.  Every model is a function from DataFrames to a DataFrame, so the
same code serves batch rebuilds, incremental merges and streaming jobs.
"""

__version__ = "0.1.0"
