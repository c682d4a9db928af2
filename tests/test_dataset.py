"""The dataset build, its class balance and its summary against a plain-Python build.

Labels come from ``tag_labels`` (checked against its own SQL elsewhere); the
year filter, the label join, the cleaning, the keep test, the publisher
hash and the label filter are redone here row by row.
"""

import datetime as dt
import hashlib
from collections import Counter

import pytest

import textcheck as tc
from presswork import jobs
from presswork.operators import paragraphs as par
from presswork.sources import tables as tb

YEAR = 1869


def _side(series: str) -> str:
    u = int(hashlib.md5(f"0:{series}".encode("utf-8")).hexdigest()[:8], 16) / 4294967296.0
    return "train" if u < 0.8 else "test"


def _python_build(spark, data_dir):
    stops = set(par.stop_word_list(tb.read_stop_words(spark, data_dir)))
    labels = jobs.tag_labels(spark, data_dir).collect()
    by_series = {}
    for lab in labels:
        by_series.setdefault(lab.series, []).append(lab)
    year_rows, joined = 0, []
    for r in tb.read_issues(spark, data_dir).collect():
        if r.date is None or not (dt.date(YEAR, 1, 1) <= r.date < dt.date(YEAR + 1, 1, 1)):
            continue
        year_rows += 1
        for lab in by_series.get(r.series, []):
            joined.append((r, lab))
    paragraphs = []
    for r, lab in joined:
        for i, p in enumerate(tc.paragraphs(r.text)):
            c = tc.clean(p, stops)
            if tc.keep(c):
                paragraphs.append(
                    (r.series, r.issue, r.date, i, lab.metadata, lab.issue_label, _side(r.series), tc.comma_format(c))
                )
    return year_rows, joined, paragraphs


def _kept(rows):
    return [row for row in rows if row[6] == "test" or row[5] in (0.0, 1.0)]


@pytest.fixture(scope="module", params=["tiny", "odd"])
def case(request, spark, tiny_dir, odd_dir):
    data_dir = tiny_dir if request.param == "tiny" else odd_dir
    return data_dir, _python_build(spark, data_dir)


def test_dataset_rows_match(spark, case):
    data_dir, (_, _, paragraphs) = case
    got = Counter(tuple(r) for r in jobs.build_paragraph_dataset(spark, data_dir).collect())
    assert got == Counter(_kept(paragraphs))


def test_class_balance_matches(spark, case):
    data_dir, (_, _, paragraphs) = case
    expected = Counter((row[6], row[5]) for row in _kept(paragraphs))
    got = {(r.split, r.issue_label): r.n for r in jobs.class_balance(spark, data_dir).collect()}
    assert got == dict(expected)


def test_dataset_summary_matches(spark, case):
    data_dir, (year_rows, joined, paragraphs) = case
    row = jobs.dataset_summary(spark, data_dir).collect()
    assert len(row) == 1
    s = row[0]
    series = {r.series for r, _ in joined}
    assert s.n_year_rows == year_rows
    assert s.n_labelled_rows == len(joined)
    assert s.n_series == len(series)
    assert s.n_train_series == sum(1 for x in series if _side(x) == "train")
    assert s.n_paragraphs == len(paragraphs)
    for c in range(4):
        assert s[f"n_label{c}"] == sum(1 for p in paragraphs if p[5] == float(c))
