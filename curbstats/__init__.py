"""Parking-ticket and county census analytics as Spark DataFrame jobs.

`curbstats.catalog` names every report as a function of (spark, tables_dir); the modules under
`curbstats.plans` hold the same reports as functions of DataFrames, for use on any source.
"""

__version__ = "0.1.0"
