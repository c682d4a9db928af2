"""Run one named job and store its result.

    spark-submit --py-files presswork.zip presswork/__main__.py JOB DATA_DIR OUT_PATH [--format csv]
    python -m presswork JOB DATA_DIR OUT_PATH --master local[8]
    python -m presswork archive_run DATA_DIR OUT_PATH --directory publishers.csv
    python -m presswork score_unseen DATA_DIR OUT_PATH --run FOLDER_OF_AN_ARCHIVE_RUN

``JOB`` is any function of :mod:`presswork.jobs` (``end_to_end_classification``,
``metric_report``, ``issue_report`` ...); ``DATA_DIR`` holds the archive tables;
the result is written to ``OUT_PATH``, a new folder.  ``archive_run``
goes from the issues and a publisher directory in CSV to a trained model and both
reports, all in ``OUT_PATH``; ``score_unseen`` scores the rest of the archive with that
model.  CSV files have the dialect of :mod:`presswork.sources.csv`.  Without
``--master`` the master comes from ``spark-submit`` or the cluster.  Jobs that
store intermediate tables need ``spark.checkpoint.dir`` on a cluster.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from presswork import jobs
from presswork.operators.paragraphs import stop_words_for_cleaning
from presswork.plans import archive
from presswork.session import build_session
from presswork.sources import tables
from presswork.sources.csv import write_csv


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__ and name not in RUNS
    )


def _archive_run(spark: SparkSession, args: argparse.Namespace) -> None:
    issues, stop_words = tables.read_issues(spark, args.data_dir), tables.read_stop_words(spark, args.data_dir)
    archive.archive_run(spark, issues, args.directory, stop_words, args.out_path)


def _score_unseen(spark: SparkSession, args: argparse.Namespace) -> None:
    stops = stop_words_for_cleaning(tables.read_stop_words(spark, args.data_dir))
    labels = spark.read.parquet(f"{args.run}/dataset/labels")
    archive.score_unseen(tables.read_issues(spark, args.data_dir), labels, stops, f"{args.run}/model", args.out_path)


# Jobs with inputs of their own, which write their output themselves.
RUNS = {"archive_run": _archive_run, "score_unseen": _score_unseen}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="presswork", description="Run one named presswork job.")
    parser.add_argument("job", choices=[*job_names(), *RUNS])
    parser.add_argument("data_dir")
    parser.add_argument("out_path")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--directory", help="archive_run: the publisher directory as a CSV file")
    parser.add_argument("--run", help="score_unseen: the output folder of an archive run")
    parser.add_argument("--master", default=None)
    parser.add_argument("--shuffle-partitions", type=int, default=200)
    args = parser.parse_args(argv)
    for job, option in (("archive_run", "directory"), ("score_unseen", "run")):
        if args.job == job and not getattr(args, option):
            parser.error(f"{job} needs --{option}")
    spark = build_session(master=args.master, shuffle_partitions=args.shuffle_partitions)
    if args.job in RUNS:
        RUNS[args.job](spark, args)
        return
    result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.format == "csv":
        write_csv(result, args.out_path)
    else:
        result.write.parquet(args.out_path)


if __name__ == "__main__":
    main()
