"""nightwatch: a Spark-native warehouse load and analytics library for an
alarm-monitoring archive of guarded objects, events and incidents.

The library turns the ten legacy source tables into a six-table star schema
(three dimensions, two month-partitioned facts and a link table), masking
personal data on the way, and answers the operational questions the
warehouse exists for: data quality, dispatch, conversion of events into
incidents, object activity and more.  Every job is a DataFrame plan that
Spark partitions and shuffles; no row passes through the driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "schemas", "session"]
