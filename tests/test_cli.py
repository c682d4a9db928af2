"""The command-line runner writes a job's result where it is told."""

import pytest
from pyspark.sql import types as T

from presswork import jobs
from presswork.__main__ import job_names, main
from presswork.sources import schemas
from presswork.sources import tables as tb
from presswork.sources.csv import read_csv, write_csv


def test_every_job_is_offered():
    names = job_names()
    assert "end_to_end_classification" in names and "score_bands" in names
    assert all(not n.startswith("_") for n in names)


def test_runner_writes_the_job_result(spark, tiny_dir, tmp_path):
    out = str(tmp_path / "bands")
    main(["score_bands", tiny_dir, out, "--format", "csv", "--shuffle-partitions", "8"])
    written = read_csv(spark, out, T.StructType.fromDDL("band string, n bigint"))
    assert sorted(tuple(r) for r in written.collect()) == sorted(tuple(r) for r in jobs.score_bands(spark, tiny_dir).collect())


def test_csv_results_keep_every_value(spark, tiny_dir, tmp_path):
    main(["catalogue_csv_roundtrip", tiny_dir, str(tmp_path / "directory"), "--format", "csv"])
    with pytest.raises(Exception, match="already exists"):
        main(["score_bands", tiny_dir, str(tmp_path / "directory")])
    back = read_csv(spark, str(tmp_path / "directory"), schemas.CATALOGUE)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, tb.read_catalogue(spark, tiny_dir).collect()))


def test_a_run_from_a_csv_directory_and_its_rest(spark, tiny_dir, tmp_path):
    directory, run, rest = (str(tmp_path / name) for name in ("directory", "run", "rest"))
    write_csv(tb.read_catalogue(spark, tiny_dir), directory)
    main(["archive_run", tiny_dir, run, "--directory", directory])
    assert spark.read.parquet(f"{run}/summary").count() > 0
    main(["score_unseen", tiny_dir, rest, "--run", run])
    assert spark.read.parquet(rest).count() > 0
    with pytest.raises(SystemExit):
        main(["archive_run", tiny_dir, run])
