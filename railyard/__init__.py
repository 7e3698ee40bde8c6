"""railyard: rail punctuality analytics on Apache Spark.

Raw station directories, daily timetables and hourly live-running feed
blocks go in; planned stops with actual times, per-station delay statistics,
map exports, account tables and API usage reports come out.  Every job is a
DataFrame transformation, so Catalyst plans it and the cluster runs it.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
