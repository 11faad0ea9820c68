"""clickwarden: click-fraud detection for advertising click streams on Apache Spark.

The package ingests JSON click events (landed JSON-lines files or message-broker
records), validates them, labels every click with a bot verdict under one of three
detection policies, keeps ban intervals and score caches, and reports click rates,
page transitions and bot exposure.  Everything is expressed with DataFrames,
Spark SQL functions and Structured Streaming.
"""

from clickwarden.rules import DEFAULT_RULE, Rule

__all__ = ["Rule", "DEFAULT_RULE"]
