"""Late files, odd CSV text, long white space, rare positives and time zones."""

import datetime as dt
import os
import time

import pytest

from presswork.functions import text
from presswork.operators import comparison, metrics
from presswork.plans import dataset
from presswork.sources import csv, schemas


def test_csv_keeps_null_and_text_apart(spark, tmp_path):
    values = [None, "", "\\N", "\\\\N", "\\", '"', 'a "b", c', "two\nlines", "x\r\ny", " 007 ", "007", "é\\"]
    table = spark.createDataFrame(list(enumerate(values)), "id int, text string")
    back = csv.read_csv(spark, csv.write_csv(table, str(tmp_path / "t")), table.schema)
    assert [r.text for r in back.orderBy("id").collect()] == values


def _arrow(df):
    return df.toArrow().schema


def test_long_white_space_cleans_quickly(spark):
    start = time.perf_counter()
    cleaned = spark.createDataFrame([("Senate" + " " * 80_000 + "voted ,  and\t,tariff",)], "t string").select(text.normalise("t")).first()[0]
    assert cleaned == "Senate voted,and,tariff"
    assert time.perf_counter() - start < 15


def test_binned_areas_with_rare_positives(spark):
    rows = spark.range(200_000).selectExpr(
        "'s' series", "cast(id as string) issue", "0 pos", "IF(id < 20, 1.0D, 0.0D) issue_label",
        "array((id + 1) / 400000D, 1 - (id + 1) / 400000D) probability", "timestamp'2025-01-01' scored_at",
    )
    areas = metrics.binned_auc(rows).first()
    assert areas.auc_pr == pytest.approx(1.0, abs=0.005) and areas.auc_roc == pytest.approx(1.0, abs=0.005)


def _scored_rows(spark, probabilities):
    rows = [("s", f"i{k}", 0, label, [1 - p, p], None) for k, (p, label) in enumerate(probabilities)]
    return spark.createDataFrame(rows, "series string, issue string, pos int, issue_label double, probability array<double>, scored_at timestamp")


def test_few_scores_give_exact_binned_areas(spark):
    """Most rows share one score, so that quantiles would skip the rare ones."""
    rows = [(0.5, float(k % 3 == 0)) for k in range(6000)] + [(k / 1000, float(k % 7 > 2)) for k in range(1, 500)]
    scores = _scored_rows(spark, rows)
    found = metrics.binned_auc(scores).first()
    assert found.auc_pr == pytest.approx(metrics.auc_pr(scores).first()[0], abs=1e-12)
    assert found.auc_roc == pytest.approx(metrics.auc_roc(scores).first()[0], abs=1e-12)


def test_binned_areas_use_no_more_bins_than_asked(spark, monkeypatch):
    scores = _scored_rows(spark, [(k / 9000, float(k % 5 == 0)) for k in range(9000)])
    seen = []
    terms = metrics._area_terms
    monkeypatch.setattr(metrics, "_area_terms", lambda p, *a: seen.append(p.select("p1").distinct().count()) or terms(p, *a))
    found = metrics.binned_auc(scores, 100).first()
    assert 50 < seen[0] <= 100
    assert found.auc_roc == pytest.approx(metrics.auc_roc(scores).first()[0], abs=0.005)


def test_compared_versions_keep_the_row_that_a_merge_keeps(spark):
    at = dt.datetime(2025, 10, 1)
    rows = [("s", "i", 0, None, 1.0, text, p, version, at) for text, p, version in (("a", [0.25, 0.5], "m1"), ("b", [0.5, 0.5], "m1"), ("b", [0.5, 0.5], "m2"))]
    found = comparison.compare_models(spark.createDataFrame(rows, schemas.PARAGRAPH_SCORES)).collect()
    assert [(r.n, r.mean_shift) for r in found] == [(1, 0.0)]


def test_year_without_issues_says_so(spark, tmp_path):
    issues = spark.createDataFrame([], schemas.ISSUES)
    catalogue = spark.createDataFrame([], schemas.CATALOGUE)
    stops = spark.createDataFrame([], schemas.STOP_WORDS)
    with pytest.raises(dataset.EmptyDataset):
        dataset.build_paragraph_dataset(spark, issues, catalogue, stops, str(tmp_path / "d"))
