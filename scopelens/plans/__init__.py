"""Named jobs over a folder of stored tables.

Every job takes ``(spark, tables)``, where ``tables`` is the folder holding
one Parquet table per name (``sectors.parquet``, ``crawl_pages.parquet``,
...), and returns a DataFrame. Jobs read only the columns they need so the
Parquet scans prune the rest.
"""
