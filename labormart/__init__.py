"""labormart: a PySpark batch and streaming pipeline for labour-market data marts.

Raw job-posting CSV files and job-seeker statistics are landed as dated Parquet
(Bronze), validated, joined by normalised country, counted and ranked (Silver),
and published as three marts (Gold) that paged, top-k and share-of-total read
paths query.
"""

__version__ = "0.1.0"
