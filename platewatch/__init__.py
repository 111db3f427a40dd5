"""platewatch: restaurant health-inspection analytics on Apache Spark.

The library turns raw paged CSV extracts of inspection records into dated
snapshots, a fact table, each restaurant's latest graded inspection, and the
violation summaries and dashboard queries built on them.  Every plan is a
pure ``DataFrame -> DataFrame`` function so Catalyst sees the whole query.
"""

__version__ = "0.1.0"
