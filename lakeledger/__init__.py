"""Retail lakehouse jobs on Apache Spark.

Daily CSV drops of customers, orders and sales are loaded into bronze history
tables, typed and joined into silver tables, and summarised into gold tables.
Around that core sit deduplicated "current" tables, data-quality reports,
analytics, incremental merges, streaming ingest and small models, all written
as DataFrame transformations that Catalyst plans and the cluster executes.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]
