"""saleslake: a Spark-native medallion pipeline for a retail sales feed.

Raw API responses land as date-partitioned bronze documents, one day of bronze
becomes a typed, deduplicated and geo-enriched silver table, and silver feeds
eight gold reporting tables plus a set of analytical views.  Every step is a
DataFrame function built from Spark's own expressions, so Catalyst plans and
distributes all of it.
"""

__version__ = "0.1.0"
