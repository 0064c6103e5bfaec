"""plugcast: Spark-native analytics for irregularly sampled, per-asset telemetry.

The package turns raw fleet telemetry (battery readings from electric vehicles)
into clean canonical readings, profiles reporting behaviour, builds gap-aware
features and future targets, trains and scores plug-in and energy-to-full
forecasts with MLlib, and monitors logged forecasts against what happened.

Layout:

* ``functions``  column expressions (timestamp grammar, clipping, rounding).
* ``sources``    readers and writers: landing telemetry, charger feed, CSV, JSON.
* ``operators``  ``DataFrame -> DataFrame`` building blocks (ordered series
  windows with hot-key splitting, gaps, features, profiles, metrics).
* ``plans``      end-to-end jobs over a folder of tables, one per report.
* ``streaming``  Structured Streaming versions of ingest, alerts and stats.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
