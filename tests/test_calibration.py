"""Calibration of class probabilities, and gaps in the archive, on rows made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from presswork import jobs
from presswork.operators import calibration, coverage
from presswork.sources import schemas

DAY = dt.date(1869, 1, 4)


def _scores(spark, rows):
    """Stored scores from (series, label, class-1 probability)."""
    written = dt.datetime(2025, 3, 1)
    full = [
        (series, f"{series}/{i}", 0, DAY, label, "text", None if p is None else [1 - p, p], "m", written)
        for i, (series, label, p) in enumerate(rows)
    ]
    fields = ["series", "issue", "pos", "date", "issue_label", "cleaned_paragraph", "probability", "model_version", "scored_at"]
    assert fields == schemas.PARAGRAPH_SCORES.names
    return spark.createDataFrame(full, schemas.PARAGRAPH_SCORES)


def test_too_sure_scores_move_to_the_observed_shares(spark):
    # In every publisher, 3 of 10 rows scored 0.05 and 7 of 10 scored 0.95 have label 1.
    rows = [(f"s{s}", float(k < ones), p) for s in range(12) for p, ones in ((0.05, 3), (0.95, 7)) for k in range(10)]
    rows += [("s0", None, 0.95), ("s0", 2.0, 0.95), ("s0", 1.0, None)]
    got = calibration.recalibrated_scores(_scores(spark, rows)).collect()
    assert len(got) == 242
    for r in got:
        assert r.calibrated_p1 == pytest.approx(0.3 if r.p1 < 0.5 else 0.7)


def test_scores_stay_without_labels_of_other_publishers(spark):
    one = calibration.recalibrated_scores(_scores(spark, [("s1", 1.0, 0.25), ("s1", 0.0, 0.75)])).collect()
    assert sorted((r.p1, r.calibrated_p1) for r in one) == [(0.25, 0.25), (0.75, 0.75)]
    assert calibration.recalibrated_scores(_scores(spark, [])).count() == 0


def test_calibration_lowers_the_squared_error_of_unseen_publishers(spark, small_dir):
    labels = jobs._scores(spark, small_dir).where("issue_label IN (0, 1)").select("issue", "pos", "scored_at", "issue_label").distinct()
    joined = jobs.recalibrated_scores(spark, small_dir).join(labels, ["issue", "pos", "scored_at"])
    before, after = joined.agg(*[F.avg(F.pow(F.col(c) - F.col("issue_label"), F.lit(2))) for c in ("p1", "calibrated_p1")]).first()
    assert after < before


def test_tradeoff_of_no_rows_keeps_nothing(spark):
    rows = calibration.confidence_tradeoff(_scores(spark, [])).collect()
    assert [r.threshold for r in rows] == list(calibration.THRESHOLDS)
    assert {(r.n_issues, r.n_paragraphs, r.share, r.accuracy) for r in rows} == {(0, 0, None, None)}


def test_gap_is_measured_against_the_usual_interval(spark):
    def issue(series, day, dated=True):
        date = DAY + dt.timedelta(day)
        return series, f"{series}/{date}/ed-1", date if dated else None, "text", dt.datetime(2025, 3, 1)

    # A daily without an issue for five days, and a weekly whose eighth day isn't a gap.
    rows = [issue("daily", d) for d in (0, 1, 1, 2, 3, 8, 9)] + [issue("weekly", d) for d in (0, 7, 15)]
    rows += [issue("undated", d, dated=d != 2) for d in (0, 1, 2, 3, 4, 5)] + [issue("single", 0)]
    issues = spark.createDataFrame(rows, "series string, issue string, date date, text string, loaded_at timestamp")
    got = coverage.archive_gaps(issues).collect()
    assert [tuple(r) for r in got] == [("daily", DAY + dt.timedelta(3), DAY + dt.timedelta(8), 5, 1.0)]
