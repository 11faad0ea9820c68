"""Pieces shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_file(lines: DataFrame) -> DataFrame:
    """The lines of the earliest landed file, by (landed_at, file_path).

    The earliest file is found with one global min aggregate (one row), which
    is broadcast into the filter; nothing is collected.
    """
    first = lines.groupBy().agg(F.min(F.struct("landed_at", "file_path")).alias("_f")).select(
        F.col("_f.file_path").alias("_first_path"))
    return lines.join(F.broadcast(first), lines["file_path"] == first["_first_path"], "inner").drop("_first_path")


# Report parameters fixed by the reporting jobs: the report instant and its horizon.
REPORT_AS_OF = 1709640000
REPORT_HORIZON = 600
# Replays evaluate cache freshness and idle state at the start of the click span.
SPAN_START = 1709510400
SPAN_END = 1709683200
