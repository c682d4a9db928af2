"""One archive run from a CSV directory to both reports, then scoring of the rest with its saved model."""

import math
import re

import pytest
from presswork.plans import cross_validation
from presswork.session import work_dir
from presswork.sources.csv import write_csv


def test_held_out_publishers(spark):
    words = {0.0: "tariff states rights", 1.0: "union reconstruction grant"}
    rows = [(f"s{k}", f"s{k}/{i}", None, i, float(k % 2), f"{words[k % 2]} paper{i}") for k in range(12) for i in range(3)]
    schema = "series string, issue string, date date, pos int, issue_label double, cleaned_paragraph string"
    found = cross_validation.cross_validate(spark.createDataFrame(rows, schema), work_dir(spark, "folds")).collect()
    assert {r.series for r in found} == {f"s{k}" for k in range(12)} and len({r.fold for r in found}) > 1
    assert all(r.n == r.n_correct == 3 and r.verdict == int(r.series[1:]) % 2 for r in found)
    one_sided = spark.createDataFrame([r for r in rows if r[4] == 0.0], schema)
    alone = cross_validation.cross_validate(one_sided, work_dir(spark, "folds")).collect()
    assert all(r.n == 3 and r.n_correct is None and r.mean_p0 is None and r.verdict is None for r in alone)
