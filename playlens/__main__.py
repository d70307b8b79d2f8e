"""Run the whole pipeline from the command line.

    python -m playlens --data /data/music --root s3a://bucket/playlens [--fresh]
        [--music-csv DIR --listening-csv DIR]

Reads the staging tables from ``--data`` (after writing them there from folders
of CSV files, if these are named), runs the ten jobs in order
under ``--root`` and prints the row count of every result table. Without
``--fresh`` a stopped run resumes where it stopped.
"""

from __future__ import annotations

import argparse

from playlens.plans.csv_ingest import stage_csv_folders
from playlens.plans.jobs import run_all_jobs
from playlens.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m playlens", description=__doc__.split("\n")[0])
    parser.add_argument("--data", required=True, help="folder holding the staging Parquet tables")
    parser.add_argument("--root", required=True, help="output folder for every layer")
    parser.add_argument("--music-csv", help="folder of catalogue CSV files to stage first")
    parser.add_argument("--listening-csv", help="folder of listening CSV files to stage first")
    parser.add_argument("--fresh", action="store_true", help="rebuild every job instead of resuming")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    if bool(args.music_csv) != bool(args.listening_csv):
        parser.error("--music-csv and --listening-csv go together")
    spark = build_session(app_name="playlens-pipeline", master=args.master)
    if args.music_csv:
        stage_csv_folders(spark, args.music_csv, args.listening_csv, args.data)
    run_all_jobs(spark, args.data, root=args.root, resume=not args.fresh).show(100, truncate=False)


if __name__ == "__main__":
    main()
