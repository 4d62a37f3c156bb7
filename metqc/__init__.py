"""metqc: quality control and gap-filling of environmental sensor time series on Spark.

Raw data-logger text, yearly archive CSVs, flux summaries and reanalysis downloads are read
as DataFrames, put on a half-hourly grid, checked against range rules and filled by night
zeroing, smoothing, regression or substitution. Every value carries a quality code that says
where it came from. All work is expressed with the DataFrame API so that Catalyst plans it
and the cluster partitions it by station and time.
"""

from metqc.session import ensure_utc, work_path
from metqc.tables import Tables

__all__ = ["Tables", "ensure_utc", "work_path"]
