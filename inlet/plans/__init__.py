"""Runnable jobs. Each takes a SparkSession and the folder holding the input tables
(``<name>.parquet`` each) and returns a DataFrame of its result.
"""
