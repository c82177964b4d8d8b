"""wattwise: smart-meter consumption analytics on Apache Spark.

Half-hourly meter readings are stitched from overlapping quarterly extracts,
matched to the supply agreement, load profile and annual estimate in force at
each half hour, and compared with the estimate.  Every stage is a function from
DataFrames to a DataFrame, so Spark's optimizer sees one declarative plan.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
