"""Profiling operators: DataFrame in, DataFrame out, built from Spark functions."""
