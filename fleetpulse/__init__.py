"""fleetpulse: vehicle telemetry analytics on Spark.

Raw tracker frames become journeys, heavy-throttle and fuel-theft alerts, route labels from an
MLlib classifier, and per-vehicle lookups, all as DataFrame and Structured Streaming jobs.
"""

__version__ = "0.1.0"
