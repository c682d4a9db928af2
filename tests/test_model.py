"""Classifier invariants: probabilities, save and reload, the log-loss law and one-class refusal."""

import math

import pytest


def test_end_to_end_verdicts_follow_the_stored_scores(spark, tiny_dir, tmp_path):
    from collections import defaultdict

    from presswork.plans import dataset as ds
    from presswork.plans import end_to_end as e2e
    from presswork.sources import tables as tb

    out = str(tmp_path / "e2e")
    verdicts = e2e.end_to_end(
        spark, tb.read_issues(spark, tiny_dir), tb.read_catalogue(spark, tiny_dir), tb.read_stop_words(spark, tiny_dir), out
    ).collect()
    scored = spark.read.parquet(f"{out}/scored")
    dataset = ds.kept(spark.read.parquet(f"{out}/dataset/paragraphs"))
    assert scored.count() == dataset.count()
    groups = defaultdict(list)
    for r in scored.collect():
        groups[r.series].append(r)
    got = {r.series: r for r in verdicts}
    assert set(got) == set(groups)
    for series, rows in groups.items():
        mean = sum(r.p0 for r in rows) / len(rows)
        verdict = 0 if mean > 0.5 else 1

        def score(r):
            return r.p0 if verdict == 0 else r.p1

        best = min(rows, key=lambda r: (-score(r), r.issue, r.pos, r.cleaned_paragraph))
        g = got[series]
        assert g.verdict == verdict
        assert g.mean_p0 == pytest.approx(mean, rel=1e-12)
        assert (g.issue, g.pos, g.cleaned_paragraph) == (best.issue, best.pos, best.cleaned_paragraph)
        assert g.score == score(best)
