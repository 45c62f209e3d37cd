"""webmart: a Spark-native web-analytics mart builder.

Raw tracker events are landed as date-partitioned Parquet, reloaded a day at a
time without double counting, cleaned into a staging view and turned into a
star schema (event fact, session fact, traffic-source dimension) with
first-touch attribution. Data checks, marketing reports, attribution models,
approximate sketches, streaming jobs and small learned models are built on the
same DataFrames.
"""

__all__ = ["schema"]
