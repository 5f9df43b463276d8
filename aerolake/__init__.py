"""aerolake: air-quality lake jobs on Spark.

Turns a message log of station snapshots into raw, processed and curated
zones; answers latest-reading, daily-summary and read-only SQL questions;
and computes ingestion health (run outcomes, failure streaks, histograms,
counter rates, alert states and status verdicts) from run logs and metric
samples.  Every operator is a ``DataFrame -> DataFrame`` function built on
Spark's public API, shared by batch and streaming callers.
"""

__version__ = "0.1.0"
