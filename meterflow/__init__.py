"""meterflow: trip-record analytics on Spark.

Loading and consolidating monthly trip files, cleaning and profiling them,
joining them to the zone lookup, summary statistics and reports, reproducible
train/test splits, MLlib fare models with their hold-out metrics, and streaming
versions of the file-arrival jobs. Everything is a function from DataFrames
(or paths) to DataFrames; the caller owns the Spark session.
"""
