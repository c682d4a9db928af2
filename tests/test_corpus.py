"""Corpus validation: reasons per rejected copy, whatever the chunking of large copy groups."""

import datetime as dt
from collections import Counter

import pytest

from presswork.operators import corpus as corp
from presswork.sources import tables as tb

LOADED = dt.datetime(2025, 3, 1, 12, 0)
LATER = dt.datetime(2025, 4, 1, 12, 0)


def _issues(spark, rows):
    return spark.createDataFrame(rows, "series string, issue string, date date, text string, loaded_at timestamp")


def test_copies_and_supersession_with_small_chunks(spark):
    day = dt.date(1869, 3, 1)
    rows = (
        [("sx1", "sx1/1869-03-01/ed-1", day, "Senate met\n\nand voted", LOADED)] * 7
        + [("sx1", "sx1/1869-03-01/ed-1", day, "Senate met again", LATER)] * 2
        + [("sx2", "sx2/1869-03-01/ed-1", None, "no date", LOADED)] * 4
        + [("sx2", "sx2/1869-03-02/ed-1", day, "   ", LOADED)]
    )
    issues = _issues(spark, rows)
    expected = Counter(
        {
            ("sx1", "sx1/1869-03-01/ed-1", day, LOADED, "duplicate"): 6,
            ("sx1", "sx1/1869-03-01/ed-1", day, LOADED, "superseded"): 1,
            ("sx1", "sx1/1869-03-01/ed-1", day, LATER, "duplicate"): 1,
            ("sx2", "sx2/1869-03-01/ed-1", None, LOADED, "null_date"): 4,
            ("sx2", "sx2/1869-03-02/ed-1", day, LOADED, "blank_text"): 1,
        }
    )
    for chunk in (1, 3, 100):
        accepted, rejected = corp.validate_issues(issues, chunk_rows=chunk)
        assert Counter(tuple(r) for r in rejected.collect()) == expected
        assert [tuple(r) for r in accepted.collect()] == [
            ("sx1", "sx1/1869-03-01/ed-1", day, "Senate met again", LATER)
        ]


@pytest.mark.parametrize("chunk", [1, 2])
def test_chunking_leaves_odd_table_results_unchanged(spark, odd_dir, chunk):
    issues = tb.read_issues(spark, odd_dir)
    acc, rej = corp.validate_issues(issues)
    acc_c, rej_c = corp.validate_issues(issues, chunk_rows=chunk)
    assert Counter(tuple(r) for r in rej_c.collect()) == Counter(tuple(r) for r in rej.collect())
    assert Counter(tuple(r) for r in acc_c.collect()) == Counter(tuple(r) for r in acc.collect())
