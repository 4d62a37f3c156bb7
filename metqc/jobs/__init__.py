"""Runnable jobs: each takes a SparkSession and the folder holding the network's tables.

Every job reads the tables it needs from ``<data_dir>/<table>.parquet`` and returns a DataFrame;
jobs with side effects (stores, exported files, streams) write below a fresh folder under the
session's checkpoint folder and return what they wrote or read back.
"""
