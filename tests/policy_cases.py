"""Boundary inputs for the three policies under the default rule (N=20, W=10, E=600).

``21@0`` is 21 clicks at T0 + 0 and ``/`` starts a new batch; labels are listed
in arrival order, ``21T 1F`` meaning 21 bot clicks then one human click.
"""

from __future__ import annotations

T0 = 1704067200  # 2024-01-01 00:00:00 UTC, on a 600 s bucket boundary

SLOW = " ".join(f"1@{10 * i}" for i in range(21))
SLOW_BATCHES = " / ".join(f"1@{10 * i}" for i in range(21))

# (case, input, rate, streak, bucket)
CASES = [
    ("bot", "40@0", "40T", "40T", "40T"),
    ("human", "10@0", "10F", "10F", "10F"),
    ("release", "40@0 / 1@1200 1@1201", "40T 2F", "40T 2F", "40T 2F"),
    ("exactly_n", "20@0", "20F", "20F", "20T"),
    ("n_plus_one", "21@0", "21T", "21T", "21T"),
    ("slow_one_batch", SLOW, "21F", "21T", "21F"),
    ("slow_batch_each", SLOW_BATCHES, "21F", "20F 1T", "19F 2T"),
    ("pause_next_batch", "21@0 / 1@11", "22T", "21T 1F", "22T"),
    ("pause_same_batch", "21@0 1@11", "22T", "22F", "22T"),
    ("late_click", "21@100 / 1@70 / 1@101", "21T 1F 1T", "21T 2F", "23T"),
    ("end_of_ban", "21@0 / 1@600 / 1@601", "22T 1F", "21T 2F", "22T 1F"),
    ("bucket_boundary", "21@595 / 1@605", "22T", "22T", "21T 1F"),
    ("just_inside_window", "11@0 10@9", "11F 10T", "21T", "21T"),
    ("just_outside_window", "11@0 10@10", "21F", "21T", "21F"),
]


def clicks_of(spec: str, ip: str = "192.0.2.1") -> list[tuple]:
    """(ip, event_time, batch_id, seq) rows in arrival order."""
    rows, seq = [], 0
    for b, part in enumerate(spec.split("/")):
        for token in part.split():
            k, s = token.split("@")
            for _ in range(int(k)):
                rows.append((ip, T0 + int(s), b + 1, seq))
                seq += 1
    return rows


def labels_of(spec: str) -> list[bool]:
    out = []
    for token in spec.split():
        out += [token[-1] == "T"] * int(token[:-1])
    return out


def streak_recurrence(times: list[int], n: int = 20, w: int = 10, start=(0, 0, None)):
    """The streak rule applied click by click: the state after each click."""
    last, count, detected = start
    states = []
    for t in times:
        hi = max(t, last)
        if abs(t - last) > w:
            last, count, detected = hi, 1, None
        elif count >= n:
            last, count, detected = hi, 1, hi
        else:
            last, count, detected = hi, count + 1, detected
        states.append((last, count, detected))
    return states
