"""shopflow: e-commerce clickstream analytics on Spark.

Batch jobs summarise and filter visit sessions, rank categories and their most
active sessions, measure page-to-page conversion and find the leading products
of each area.  Ad-click jobs type a message log, keep per-user and per-ad daily
totals, grow a blacklist of abusive users, rank ads per province and report a
per-minute trend, in batch or as Structured Streaming queries.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's own
expressions, so Catalyst prunes columns, pushes filters into the scan and keeps
the work inside whole-stage code generation.
"""

__version__ = "0.1.0"
