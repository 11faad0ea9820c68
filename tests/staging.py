"""Landing folders and broker replay files built from the test tables."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq


def write_landing(folder: str, wire_lines_path: str, files: slice | None = None) -> list[str]:
    """One Parquet file per landed file, modification time = landing time; returns written names."""
    table = pq.read_table(wire_lines_path).to_pandas()
    firsts = table.groupby("file_path", observed=True)["landed_at"].min().reset_index().sort_values(["landed_at", "file_path"])
    names = []
    chosen = firsts.iloc[files] if files is not None else firsts
    for pos, row in chosen.iterrows():
        part = table[table["file_path"] == row["file_path"]].sort_values("line_no")
        name = os.path.join(folder, f"clicks-{int(row['landed_at'].timestamp() * 1e6):020d}.parquet")
        part = part.astype({"line_no": "int32"})
        part.to_parquet(name, index=False)
        ts = row["landed_at"].timestamp()
        os.utime(name, (ts, ts))
        names.append(name)
    return names


def write_broker_replay(folder: str, broker_path: str, chunk_s: int = 12 * 3600, chunks: slice | None = None):
    table = pq.read_table(broker_path).to_pandas()
    sec = table["timestamp"].astype("int64") // 10**9 if str(table["timestamp"].dtype).startswith("datetime64[ns") \
        else table["timestamp"].map(lambda t: int(t.timestamp()))
    table["_chunk"] = sec // chunk_s
    keys = sorted(table["_chunk"].unique())
    keys = keys[chunks] if chunks is not None else keys
    for k in keys:
        part = table[table["_chunk"] == k].drop(columns=["_chunk"])
        name = os.path.join(folder, f"records-{int(k):012d}.parquet")
        part.to_parquet(name, index=False)
        os.utime(name, (float(k * chunk_s), float(k * chunk_s)))


def scratch(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=prefix, dir="/tmp")
