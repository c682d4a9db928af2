"""Report, metric and distribution operators on small hand-made scoring runs."""

import datetime as dt

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from presswork.functions.labels import label_from_tags
from presswork.operators import catalogue as cat
from presswork.operators import distributions as dist
from presswork.operators import groups as grp
from presswork.operators import metrics as met
from presswork.sources import schemas

T0 = dt.datetime(2025, 10, 1, 12, 0, 0)

# Eight scored paragraphs: (row, series, issue, pos, label, p0).
EIGHT = [
    (1, "A", "A1", 0, 0.0, 0.9),
    (2, "A", "A1", 1, 0.0, 0.8),
    (3, "B", "B1", 0, 1.0, 0.8),
    (4, "A", "A2", 0, 0.0, 0.6),
    (5, "B", "B2", 0, 1.0, 0.5),
    (6, "B", "B1", 1, 1.0, 0.3),
    (7, "C", "C1", 0, 2.0, 0.25),
    (8, "B", "B2", 1, 1.0, 0.1),
]


def scores_frame(spark, rows):
    data = [
        (s, i, p, dt.date(1869, 1, 1), lab, f"text {n}", None if p0 is None else [p0, 1.0 - p0], "m1", T0)
        for n, s, i, p, lab, p0 in rows
    ]
    return spark.createDataFrame(data, schemas.PARAGRAPH_SCORES)


@pytest.fixture(scope="module")
def eight(spark):
    return scores_frame(spark, EIGHT)


def test_verdicts_and_representatives(eight):
    verdicts = {r.series: (round(r.mean_p0, 4), r.verdict) for r in grp.group_verdict(eight).collect()}
    assert verdicts == {"A": (0.7667, 0), "B": (0.425, 1), "C": (0.25, 1)}
    reps = {r.series: (r.cleaned_paragraph, r.score) for r in grp.group_representative(eight).collect()}
    assert reps["A"] == ("text 1", pytest.approx(0.9))
    assert reps["B"] == ("text 8", pytest.approx(0.9))
    assert reps["C"] == ("text 7", pytest.approx(0.75))


def test_mean_exactly_half_is_class_one(spark):
    df = scores_frame(spark, [(1, "H", "H1", 0, 0.0, 0.25), (2, "H", "H1", 1, 0.0, 0.75)])
    assert grp.group_verdict(df).first().verdict == 1


def test_top_k_and_rank_in_group(eight):
    top = grp.top_k_per_group(eight, k=2).collect()
    by_series = {}
    for r in top:
        by_series.setdefault(r.series, []).append((r["rank"], r.cleaned_paragraph))
    assert sorted(by_series["B"]) == [(1, "text 8"), (2, "text 6")]
    assert sorted(by_series["A"]) == [(1, "text 1"), (2, "text 2")]
    ranks = {(r.series, r["rank"]): r.issue for r in grp.rank_in_group(eight).collect()}
    assert ranks[("B", 1)] == "B1" and ranks[("B", 4)] == "B2"


def test_confusion_matrix(eight):
    cells = {(r.label, r.predicted): r.n for r in met.confusion_matrix(eight).collect()}
    assert len(cells) == 9
    assert cells[(0.0, 0.0)] == 3 and cells[(1.0, 0.0)] == 2 and cells[(1.0, 1.0)] == 2 and cells[(2.0, 1.0)] == 1
    assert sum(cells.values()) == 8


def test_roc_points_for_class_one(spark):
    without_seven = scores_frame(spark, [r for r in EIGHT if r[0] != 7])
    pts = sorted(
        ((r.fpr, r.tpr) for r in met.roc_curve(without_seven).where(F.col("class") == 1).collect()),
    )
    expected = [(0, 0), (0, 0.25), (0, 0.5), (0, 0.75), (1 / 3, 0.75), (2 / 3, 1), (1, 1)]
    assert [(round(a, 6), round(b, 6)) for a, b in pts] == [(round(a, 6), round(b, 6)) for a, b in expected]


def test_metric_values(eight, spark):
    report = met.metric_report(eight).first()
    assert report.auc_roc == pytest.approx(0.9)
    assert report.auc_pr == pytest.approx(0.951429, abs=1e-6)
    assert report.accuracy == pytest.approx(0.625)
    assert report.precision == pytest.approx(0.558333, abs=1e-6)
    assert report.recall == pytest.approx(0.625)
    assert report.f1_score == pytest.approx(0.566964, abs=1e-6)
    two = scores_frame(spark, [r for r in EIGHT if r[4] in (0.0, 1.0)])
    m = met.metric_report(two).first()
    assert (m.auc_roc, m.accuracy) == (pytest.approx(0.875), pytest.approx(0.714286, abs=1e-6))
    assert m.auc_pr == pytest.approx(0.927083, abs=1e-6)
    assert m.precision == pytest.approx(0.828571, abs=1e-6)
    assert m.f1_score == pytest.approx(0.702381, abs=1e-6)


def test_auc_examples_from_pairs(spark):
    pos = [0.2, 0.5, 0.7, 0.75, 0.9]
    neg = [0.1, 0.2, 0.4]
    rows = [(i, "S", f"I{i}", 0, 1.0, 1 - p) for i, p in enumerate(pos)] + [
        (10 + i, "S", f"J{i}", 0, 0.0, 1 - p) for i, p in enumerate(neg)
    ]
    assert met.auc_roc(scores_frame(spark, rows)).first().auc_roc == pytest.approx(0.9)
    pos = [0.2, 0.5, 0.7, 0.9]
    rows = [(i, "S", f"I{i}", 0, 1.0, 1 - p) for i, p in enumerate(pos)] + [
        (10 + i, "S", f"J{i}", 0, 0.0, 1 - p) for i, p in enumerate(neg)
    ]
    assert met.auc_pr(scores_frame(spark, rows)).first().auc_pr == pytest.approx(0.927083, abs=1e-6)


def test_metrics_agree_with_mllib(spark, small_dir):
    from presswork.sources import tables as tb

    scores = tb.read_paragraph_scores(spark, small_dir)
    labelled = met.labelled_scores(scores).where(F.col("p1").isNotNull())
    binary = labelled.select(
        F.col("p1").alias("score"), (F.col("issue_label") > 0.5).cast("double").alias("label")
    )
    ev = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", numBins=0)
    report = met.metric_report(scores).first()
    assert report.auc_roc == pytest.approx(ev.setMetricName("areaUnderROC").evaluate(binary), rel=1e-9)
    assert report.auc_pr == pytest.approx(ev.setMetricName("areaUnderPR").evaluate(binary), rel=1e-9)
    mc = MulticlassClassificationEvaluator(labelCol="issue_label", predictionCol="prediction")
    full = met.labelled_scores(scores)
    assert report.accuracy == pytest.approx(mc.setMetricName("accuracy").evaluate(full), rel=1e-9)
    assert report.precision == pytest.approx(mc.setMetricName("weightedPrecision").evaluate(full), rel=1e-9)
    assert report.recall == pytest.approx(mc.setMetricName("weightedRecall").evaluate(full), rel=1e-9)
    assert report.f1_score == pytest.approx(mc.setMetricName("f1").evaluate(full), rel=1e-9)
    binned = met.binned_auc(scores).first()
    assert abs(binned.auc_roc - report.auc_roc) <= 0.005
    assert abs(binned.auc_pr - report.auc_pr) <= 0.005


def test_empty_inputs(spark):
    empty = spark.createDataFrame([], schemas.PARAGRAPH_SCORES)
    r = met.metric_report(empty).collect()
    assert len(r) == 1 and all(v is None for v in r[0])
    assert met.multiclass_metrics(empty).collect()[0].accuracy is None
    assert dist.histogram(empty.select(F.get("probability", 0).alias("p0")), "p0").count() == 0
    assert dist.density(empty.select(F.get("probability", 0).alias("p0")), "p0").count() == 0
    bands = {r.band: r.n for r in dist.score_bands(empty.select(F.get("probability", 0).alias("p0")), "p0").collect()}
    assert bands == {"high": 0, "low": 0, "middle": 0}


def test_histogram_and_density_examples(spark):
    values = spark.createDataFrame([(v,) for v in [0.0, 0.25, 0.25, 0.5, 1.0]], "v double")
    h = dist.histogram(values, "v", bins=4).orderBy("bin").collect()
    assert [r["count"] for r in h] == [1, 2, 1, 1]
    assert h[-1].upper == 1.0
    d = {r.point: r for r in dist.density(values, "v", points=5).collect()}
    assert d[2].x == pytest.approx(0.5)
    assert d[2].density == pytest.approx(0.7852, abs=1e-4)
    single = spark.createDataFrame([(0.3,)], "v double")
    h1 = dist.histogram(single, "v").collect()
    assert len(h1) == 20 and sum(r["count"] for r in h1) == 1
    assert min(r.lower for r in h1) == pytest.approx(-0.2)
    assert dist.density(single, "v").count() == 0
    same = spark.createDataFrame([(0.3,), (0.3,)], "v double")
    assert dist.density(same, "v").count() == 0


def test_bands(eight):
    p0 = eight.select(F.get("probability", 0).alias("p0"))
    assert {r.band: r.n for r in dist.score_bands(p0, "p0").collect()} == {"high": 3, "low": 3, "middle": 2}


def test_group_histograms_sum_to_counts(spark, small_dir):
    from presswork import jobs

    hist = jobs.group_histograms(spark, small_dir)
    totals = {r.series: r.total for r in hist.groupBy("series").agg(F.sum("count").alias("total")).collect()}
    counts = {
        r.series: r.n
        for r in jobs._p0(spark, small_dir).where(F.col("p0").isNotNull()).groupBy("series").agg(F.count("*").alias("n")).collect()
    }
    assert totals == counts
    assert hist.groupBy("series").count().where(F.col("count") != 20).count() == 0


def test_approx_quantiles_rank_error(spark, small_dir):
    from presswork import jobs

    values = {}
    for r in jobs._p0(spark, small_dir).where(F.col("p0").isNotNull()).collect():
        values.setdefault(r.series, []).append(r.p0)
    for r in jobs.approx_score_quantiles(spark, small_dir).collect():
        vs = sorted(values[r.series])
        n = len(vs)
        assert r.value in vs
        positions = [i + 1 for i, v in enumerate(vs) if v == r.value]
        assert any(abs(p - r.q * n) <= 0.01 * n + 1 for p in positions)


def test_label_rules(spark):
    # Made-up directory rows covering each tag rule.
    rows = [
        ("a", "daily; democratic"), ("b", "republican"), ("c", "independent; weekly"),
        ("d", "republican; democratic"), ("e", "Democratic"), ("f", "daily;democratic"),
        ("g", "xref"), ("h", "(no report.)"), ("i", "xref; republican"), ("j", None),
        (None, "democratic"), ("k", "republican"), ("k", "democratic"),
    ]
    catalogue = spark.createDataFrame(rows, "series string, contents string")
    labels = sorted((r.series, r.issue_label) for r in cat.tag_labels(catalogue).collect())
    assert labels == [
        ("a", 0.0), ("b", 1.0), ("c", 2.0), ("d", 0.0), ("e", 3.0), ("f", 3.0), ("i", 1.0), ("k", 0.0), ("k", 1.0),
    ]
    unique = {r.series: r.issue_label for r in cat.tag_labels_unique(cat.tag_labels(catalogue)).collect()}
    assert unique["k"] == 0.0 and len(unique) == 8
    assert catalogue.select(label_from_tags("contents").alias("l")).where(F.col("l").isNull()).count() == 0
