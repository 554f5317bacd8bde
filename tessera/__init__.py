"""tessera: batch analytics over login, user, weather, text and wide-column data on Spark.

Every operator is a plain function from DataFrames to a DataFrame, built from
Spark SQL expressions so that Catalyst can push filters into scans, prune
columns and fuse stages. Sources and sinks live apart from the transforms.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "session"]
