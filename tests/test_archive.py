"""The event archive: appends, compaction, and readers at any time."""

from __future__ import annotations

import os

import pandas as pd

from clickwarden.operators import ingest
from clickwarden.sources import tables
from clickwarden.streaming import archive
from clickwarden.streaming.runner import finish
from tests.conftest import assert_same_rows, data_dir, rows_of_spark
from tests.staging import scratch, write_landing


def test_compaction_loses_and_repeats_nothing(spark, tmp_path):
    wire = os.path.join(data_dir("sf0.001"), "wire_lines.parquet")
    landing, root, cols = scratch("landing-"), str(tmp_path / "archive"), list(archive.COLUMNS)
    write_landing(landing, wire, slice(0, 12))
    finish(archive.start_event_archive(spark, landing, root, files_per_batch=4))
    reader = archive.read_archive(spark, root)  # planned before the job, read after it
    before = rows_of_spark(archive.read_archive(spark, root), cols)
    report = archive.compact_archive(spark, root).collect()
    assert all(1 == r.files_after <= r.files_before for r in report) and max(r.files_before for r in report) > 1
    assert sum(r.events for r in report) == len(before)
    assert_same_rows(rows_of_spark(reader, cols), before)
    assert_same_rows(rows_of_spark(archive.read_archive(spark, root), cols), before)
    write_landing(landing, wire)  # the rest arrives; files already taken keep their names
    finish(archive.start_event_archive(spark, landing, root))
    archive.compact_archive(spark, root)
    want = ingest.archived_events(tables.wire_lines(spark, data_dir("sf0.001")))
    assert_same_rows(rows_of_spark(archive.read_archive(spark, root), cols), rows_of_spark(want, cols))


def test_a_replay_takes_many_small_files_at_once(spark, tmp_path):
    # One made-up event in each file.
    event = '{"type": "click", "ip": "192.0.2.1", "event_time": "%d", "url": "https://shop.example/"}'
    landed = pd.Timestamp("2024-03-05", tz="UTC")
    lines = pd.DataFrame([(k, f"in/{k:03d}.json", 1, landed + pd.Timedelta(seconds=k), event % (1_709_600_000 + k)) for k in range(40)],
                         columns=["line_id", "file_path", "line_no", "landed_at", "value"])
    lines.to_parquet(tmp_path / "lines.parquet")
    landing, root = scratch("landing-small-"), str(tmp_path / "archive")
    write_landing(landing, str(tmp_path / "lines.parquet"))
    assert sorted(r.line_id for r in archive.event_archive(spark, landing, root).collect()) == list(range(40))
    assert [n for n in os.listdir(f"{root}/_checkpoint/commits") if n.isdigit()] == ["0"]
