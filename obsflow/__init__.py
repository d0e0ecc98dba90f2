"""Instrument telemetry and operator-log analytics on Spark.

Events are envelopes ``(ts, device, ec, msg)``: a time, an emitting device, an
event code and a JSON payload kept as text. The package curates raw events
through allow-lists, keeps them in monthly partitioned tables, derives observing
periods, flattens payloads into wide text reports, and publishes stored rows as
JSON change feeds, in batch or as Structured Streaming jobs.

Layout:

- ``functions``: column expressions (payload fields, time labels, JSON rows).
- ``operators``: ``DataFrame -> DataFrame`` building blocks.
- ``sources``: envelope readers and the monthly partitioned store.
- ``plans``: end-to-end jobs, each taking ``(spark, data_dir)``.
- ``streaming``: streaming routers, feeds and stateful stream jobs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
