"""Command-line entry point for the streaming jobs; each runs until stopped.

  python -m tagpulse.streaming.cli trending --relay DIR --out DIR --checkpoint DIR [--url URL]
  python -m tagpulse.streaming.cli relay    --feed DIR  --out DIR --checkpoint DIR
  python -m tagpulse.streaming.cli totals   --relay DIR --out DIR --checkpoint DIR [--seed-from PATH]
  python -m tagpulse.streaming.cli rising   --relay DIR --out DIR --checkpoint DIR [--window BATCHES]
  python -m tagpulse.streaming.cli languages  --relay DIR --origins DIR --out DIR --checkpoint DIR
  python -m tagpulse.streaming.cli dashboards --posts DIR --rules PATH --out DIR --checkpoint DIR [--url URL]

The relay leaves its lines below OUT/lines; give that folder to the other jobs as --relay.
A trigger takes at most --max-files new files, so a backlog is worked off in parts.
"""

from __future__ import annotations

import argparse
import logging
import urllib.request

from tagpulse.session import build_session

log = logging.getLogger("tagpulse.cli")


def http_sender(url: str, timeout: float = 5.0):
    """A ``send(key, body)`` that POSTs the form body to ``url``; the reply is ignored."""
    def send(key: int | str, body: str) -> None:
        req = urllib.request.Request(url, data=body.encode("utf-8"), method="POST",
                                     headers={"Content-Type": "application/x-www-form-urlencoded"})
        with urllib.request.urlopen(req, timeout=timeout):
            pass
    return send


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tagpulse.streaming.cli")
    sub = parser.add_subparsers(dest="job", required=True)
    t = sub.add_parser("trending")
    t.add_argument("--relay", required=True)
    t.add_argument("--url")
    t.add_argument("--top", type=int, default=10)
    t.add_argument("--console", action="store_true")
    r = sub.add_parser("relay")
    r.add_argument("--feed", required=True)
    o = sub.add_parser("totals")
    o.add_argument("--relay", required=True)
    o.add_argument("--seed-from")
    v = sub.add_parser("rising")
    v.add_argument("--relay", required=True)
    v.add_argument("--window", type=int, default=150)
    g = sub.add_parser("languages")
    g.add_argument("--relay", required=True)
    g.add_argument("--origins", required=True)
    d = sub.add_parser("dashboards")
    d.add_argument("--posts", required=True)
    d.add_argument("--rules", required=True)
    d.add_argument("--url")
    for p in (t, r, o, v, g, d):
        p.add_argument("--out", required=True)
        p.add_argument("--checkpoint", required=True)
        p.add_argument("--interval", default="2 seconds")
        p.add_argument("--max-files", type=int, default=1000)
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    spark = build_session(app_name=f"tagpulse-{args.job}")
    common = {"trigger": {"processingTime": args.interval}, "max_files_per_trigger": args.max_files}
    if args.job == "trending":
        from tagpulse.streaming.leaderboard import start_trending
        send = http_sender(args.url) if args.url else None
        query = start_trending(spark, args.relay, args.out, args.checkpoint, k=args.top, send=send,
                               console=args.console, **common)
    elif args.job == "relay":
        from tagpulse.streaming.relay_job import start_relay
        query = start_relay(spark, args.feed, args.out, args.checkpoint, **common)
    elif args.job == "rising":
        from tagpulse.streaming.rising import start_rising
        query = start_rising(spark, args.relay, args.out, args.checkpoint, n=args.window, **common)
    elif args.job == "languages":
        from tagpulse.streaming.languages import start_language_boards
        query = start_language_boards(spark, args.relay, args.origins, args.out, args.checkpoint, **common)
    elif args.job == "dashboards":
        from tagpulse.streaming.dashboards import start_dashboards
        query = start_dashboards(spark, args.posts, spark.read.parquet(args.rules), args.out, args.checkpoint,
                                 send=http_sender(args.url) if args.url else None, **common)
    else:
        from tagpulse.streaming import jobs
        seed = None
        if args.seed_from:
            seed = f"{args.out.rstrip('/')}/seed"
            jobs.write_seed(spark.read.parquet(args.seed_from), seed)
        query = jobs.start_totals(spark, args.relay, args.out, args.checkpoint, seed_dir=seed, **common)
    log.info("started %s", args.job)
    query.awaitTermination()


if __name__ == "__main__":
    main()
