"""roadsight: road-traffic and accident analytics on Apache Spark.

The package turns raw traffic-counter readings, police accident records and
signposted-speed road features into typed tables, and derives reports, spatial
joins and map-ready datasets from them.  Every job is a DataFrame plan that
Spark distributes; nothing is collected on the driver.

Layout:
    sources    -- readers for the raw tables and files, writers, the table store
    functions  -- column expressions (time parsing, flags, geometry, labels)
    operators  -- reusable DataFrame operators (dedup, ids, spatial joins, ...)
    plans      -- the jobs: integration, reports, zones, layers, checks
    streaming  -- Structured Streaming versions of the integration jobs
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
