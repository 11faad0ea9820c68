"""Run the live pipelines from the command line.

    python -m clickwarden ingest   --landing DIR --out DIR --checkpoint DIR
    python -m clickwarden ingest   --brokers HOST:PORT --topic T --out DIR --checkpoint DIR
    python -m clickwarden rate     --landing DIR --out DIR --checkpoint DIR [--count 20 --window 10 --expire 600]
    python -m clickwarden registry --landing DIR --out DIR
    python -m clickwarden alerts   --landing DIR --out DIR
    python -m clickwarden streak   --brokers HOST:PORT --topic T --out DIR --checkpoint DIR
    python -m clickwarden bucket   --brokers HOST:PORT --topic T --out DIR
    python -m clickwarden store    [--landing DIR] [--brokers HOST:PORT --topic T] --out DIR
    python -m clickwarden archive  --landing DIR --out DIR
    python -m clickwarden compact  --out DIR

``compact`` merges the small files of an archive, also while ``archive`` adds to
it.  ``store`` reads plain JSON-lines files and broker records together into one
verdict store and its quarantine.

Each command starts one streaming query and waits for it; ``--replay`` processes
what is available and stops instead of running continuously.
"""

from __future__ import annotations

import argparse

from clickwarden.rules import Rule
from clickwarden.session import build_session
from clickwarden.sources.broker import kafka_stream
from clickwarden.streaming import archive, detectors, ingest, live_store


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(prog="clickwarden")
    ap.add_argument("command", choices=["ingest", "rate", "registry", "alerts", "streak", "bucket", "store", "archive", "compact"])
    ap.add_argument("--landing")
    ap.add_argument("--brokers")
    ap.add_argument("--topic", default="ad-clicks")
    ap.add_argument("--out", required=True)
    ap.add_argument("--checkpoint")
    ap.add_argument("--count", type=int, default=20)
    ap.add_argument("--window", type=int, default=10)
    ap.add_argument("--slide", type=int, default=1)
    ap.add_argument("--expire", type=int, default=600)
    ap.add_argument("--lateness", type=int, default=600)
    ap.add_argument("--history", type=int, default=None, help="bound on per-address ban history, seconds")
    ap.add_argument("--routed", help="table for the streak detector's clicks and rejected records")
    ap.add_argument("--max-files", type=int, default=100, help="landed files in one micro-batch")
    ap.add_argument("--max-records", type=int, default=5_000_000, help="broker records in one micro-batch")
    ap.add_argument("--replay", action="store_true")
    ap.add_argument("--master")
    args = ap.parse_args(argv)
    spark = build_session(args.master)
    rule = Rule(count=args.count, window=args.window, slide=args.slide, expire=args.expire)
    live = not args.replay
    if args.command == "compact":
        archive.compact_archive(spark, args.out).show(truncate=False)
        return
    ckpt = args.checkpoint or f"{args.out.rstrip('/')}/_checkpoint"
    records = kafka_stream(spark, args.brokers, args.topic, max_offsets_per_trigger=args.max_records) if args.brokers else None
    if args.command == "ingest" and records is not None:
        q = ingest.start_broker_ingest(records, args.out, ckpt, live)
    elif args.command == "ingest":
        q = ingest.start_file_ingest(spark, args.landing, args.out, ckpt, live, files_per_batch=args.max_files)
    elif args.command == "store":
        q = live_store.start_click_store(spark, args.out, args.landing, records, rule, live, args.max_files)
    elif args.command == "archive":
        q = archive.start_event_archive(spark, args.landing, args.out, live, args.max_files)
    elif args.command == "rate":
        q = detectors.start_rate_detection(spark, args.landing, args.out, ckpt, rule, args.lateness, live, args.max_files)
    elif args.command == "registry":
        q = detectors.start_bot_registry(spark, args.landing, args.out, rule, live, history_s=args.history)
    elif args.command == "alerts":
        q = detectors.start_ban_alerts(spark, args.landing, args.out, rule, live, history_s=args.history)
    elif args.command == "streak":
        q = detectors.start_streak_detection(records, args.out, ckpt, rule, live=live, routed=args.routed)
    else:
        q = detectors.start_bucket_detection(records, args.out, rule, live=live)
    q.awaitTermination()


if __name__ == "__main__":
    main()
