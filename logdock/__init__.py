"""logdock: device-log harvesting and data-lake upkeep as Spark jobs.

The package finds device log archives in object storage by serial number and
day, picks the main "Combined" log of each archive, stores it under a derived
name, and reports on the archive listing, harvest requests and the lake's
transaction-logged tables. Every job is a function from DataFrames (or a
storage root) to a DataFrame; the caller owns the SparkSession.

Subpackages: ``functions`` (column expressions), ``sources`` (listings, ZIP
archives, object storage, table logs), ``operators`` (winners, ranking,
purges, Arrow hand-off), ``plans`` (the jobs and reports) and ``streaming``
(Structured Streaming jobs and the object-arrival source).
"""
