"""Tuning, explained verdicts and similar publishers, against plain Python and their laws."""

import math
from collections import Counter

import pytest
from presswork.operators import features
from presswork.plans import tuning
from presswork.session import stored, work_dir

PARAGRAPHS = "series string, split string, issue_label double, cleaned_paragraph string"


def test_a_fold_without_both_classes_outside_it_is_skipped(spark):
    rows = [(series, "train", label, "senate voted") for series, label in (("a", 0.0), ("b", 1.0))]
    found = tuning.tune_classifier(stored(spark.createDataFrame(rows, PARAGRAPHS), "two"), work_dir(spark, "tuning")).collect()
    assert [(r.n, r.log_loss, r.chosen) for r in found] == [(0, None, True), (0, None, False), (0, None, False)]


def plain_similarities(papers: dict[str, list[list[str]]]) -> dict:
    everything = [p for paragraphs in papers.values() for p in paragraphs]
    df = Counter(w for p in everything for w in set(p))
    values = {s: {w: n * math.log((len(everything) + 1) / (df[w] + 1)) for w, n in Counter(w for p in ps for w in p).items()} for s, ps in papers.items()}
    length = {s: math.sqrt(sum(v * v for v in own.values())) for s, own in values.items()}
    found = {}
    for a, own in values.items():
        near = [(-round(sum(v * values[b].get(w, 0) for w, v in own.items()) / (length[a] * length[b]), 9), b) for b in values if b != a and length[a] * length[b]]
        found |= {(a, i): (b, -s) for i, (s, b) in enumerate(sorted(n for n in near if n[0] < 0)[:5], 1)}
    return found
