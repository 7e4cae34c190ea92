"""Command line: list the jobs, or run one over a source folder.

    python -m tallyspark list
    python -m tallyspark run top_performances --source /data/games --show 20
    python -m tallyspark run titles_per_genre --source /data/catalog --output /data/results/genres
    python -m tallyspark stream load_entry_files --source /data/landing --output /data/entries \
        --checkpoint /shared/checkpoints/load_entry_files --every "1 minute"

    python -m tallyspark run gold_medals_per_athlete --source /data/games --output /data/results/gold \
        --format text --keys athlete_id,name,sex

``--output`` writes the result to a folder, or to a table if it has no slash. Parquet, CSV and JSON replace earlier
output. Keyed text (a key, a tab, then the other columns) fails if the folder exists, so no stored stage is lost. Without
``--output`` the first ``--show`` rows are printed. Spark settings come from the usual places (spark-submit, spark-defaults.conf);
iterative and streaming jobs need ``spark.checkpoint.dir`` on shared storage.
"""

from __future__ import annotations

import argparse
import sys


def _streams() -> dict:
    """Streaming jobs that run until stopped, as functions of (spark, source, output, checkpoint)."""
    from tallyspark.streaming import catalog, entries

    return {
        "load_entry_files": entries.load_entry_files,
        "load_documents": catalog.load_documents,
        "apply_title_versions": lambda spark, source, output, *a, **b: catalog.apply_title_versions(spark, source, f"{output}/table", *a, **b),
        "count_genres": catalog.count_genres,
        "tally_committees": entries.tally_committees,
        "tally_games": entries.tally_games,
        "keep_distinct": entries.keep_distinct,
        "count_arrivals": entries.count_arrivals,
        "count_in_time": entries.count_in_time,
    }


def _write(result, args) -> None:
    from tallyspark.sources import keyed_text, sinks

    if args.format == "text":
        keys = args.keys.split(",") if args.keys else result.columns[:1]
        keyed_text.write_keyed_text(result, args.output, keys, [c for c in result.columns if c not in keys])
    elif args.format == "csv":
        sinks.export_csv(result, args.output)
    elif args.format == "json":
        sinks.write_json(result, args.output)
    else:
        sinks.replace_table(result, args.output)


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="tallyspark")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--source", required=True, help="folder holding <table>.parquet datasets")
    run.add_argument("--output", help="write the result to this folder or table")
    run.add_argument("--format", choices=["parquet", "csv", "json", "text"], default="parquet", help="format of the written result")
    run.add_argument("--keys", help="columns of the key in keyed text, joined by commas (default: the first one)")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    stream = sub.add_parser("stream", help="run a streaming job continuously")
    stream.add_argument("job", choices=sorted(_streams()))
    stream.add_argument("--source", required=True, help="folder whose <table>.parquet datasets receive new files")
    stream.add_argument("--output", required=True, help="folder of the job's result tables")
    stream.add_argument("--checkpoint", required=True, help="checkpoint folder on shared storage")
    stream.add_argument("--every", default="1 minute", help="processing-time trigger interval")
    args = parser.parse_args(argv)

    if args.command == "stream":
        from tallyspark.session import build_session

        spark = build_session(f"tallyspark-{args.job}")
        _streams()[args.job](spark, args.source, args.output, args.checkpoint, available_now=False, processing_time=args.every)
        return 0

    from tallyspark.jobs import JOBS

    if args.command == "list":
        for name, (job, _) in sorted(JOBS.items()):
            doc = (job.__doc__ or "").strip().splitlines()[0] if job.__doc__ else ""
            print(f"{name:40s} {doc}")
        return 0

    if args.job not in JOBS:
        print(f"unknown job {args.job}; see 'python -m tallyspark list'", file=sys.stderr)
        return 2
    from tallyspark.session import build_session

    spark = build_session(f"tallyspark-{args.job}")
    result = JOBS[args.job][0](spark, args.source)
    if args.output:
        _write(result, args)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
