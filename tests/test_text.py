"""Paragraph splitting, cleaning, tokens and hashed features against the plain-Python rules."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import textcheck as tc
from presswork import jobs
from presswork.functions import text as tx
from presswork.operators import features as feat
from presswork.operators import paragraphs as par
from presswork.sources import tables as tb

FIXTURE_STOPS = ["about", "however", "their", "these", "which", "with"]


def one_column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "t string")


@pytest.mark.parametrize(
    "paragraph, cleaned, kept, formatted",
    [
        ("The Senate met, and voted on the tariff.", "senate , voted tariff", True, "senate, voted tariff, "),
        ("These votes, however, count with their party", "these votes,however,count party", True,
         "these votes, however, count party, "),
        ("Don't re-elect Grant in 1869!", "elect grant 1869", True, "elect grant 1869, "),
        ("Café señor über_all", "café señor über_all", True, "café señor über_all, "),
        ("alpha, beta, gamma", "alpha,beta,gamma", False, None),
        ("Election", "election", False, None),
        ("", "", False, None),
        ("cat, dog and fox, hen", ", ,", True, ""),
        ("   ", "   ", True, ""),
    ],
)
def test_cleaning_examples(spark, paragraph, cleaned, kept, formatted):
    row = one_column(spark, [paragraph]).select(
        tx.clean("t", FIXTURE_STOPS).alias("c"),
    ).select("c", tx.has_several_chunks("c").alias("k"), tx.comma_format("c").alias("f")).first()
    assert row["c"] == cleaned
    assert row["k"] == kept
    if kept:
        assert row["f"] == formatted


def test_comma_format_runs_its_pattern_once(spark):
    formatted = one_column(spark, ["senate , voted tariff", ", ,", "tariff "]).repartition(1).select(tx.comma_format("t").alias("f"))
    assert sorted(r["f"] for r in formatted.collect()) == ["", "senate, voted tariff, ", "tariff, "]
    assert formatted._jdf.queryExecution().optimizedPlan().toString().count("regexp_replace") == 1


def test_stage_examples(spark):
    df = one_column(spark, ["The Senate met, and voted.", "alpha, beta, gamma"])
    assert [r[0] for r in df.select(tx.normalise("t")).collect()] == ["The Senate met,and voted", "alpha,beta,gamma"]
    df = one_column(spark, ["The Senate met,and voted on the tariff", "Don t elect Grant in 1869", " \t"])
    assert [r[0] for r in df.select(tx.drop_short_words("t")).collect()] == [
        "Senate , voted   tariff",
        "elect Grant  1869",
        " \t",
    ]
    df = one_column(spark, ["Senate , voted   tariff", "These votes,however,count these"])
    assert [r[0] for r in df.select(tx.drop_stop_words("t", ["these"])).collect()] == [
        "senate , voted tariff",
        "these votes,however,count",
    ]


def test_split_examples(spark):
    df = spark.createDataFrame(
        [("s", "i1", "a\n\n\nb\n\n"), ("s", "i2", "a\r\n\r\nb"), ("s", "i3", ""), ("s", "i4", None)],
        "series string, issue string, text string",
    )
    rows = par.split_paragraphs(df, keep=["issue"]).collect()
    got = sorted((r.issue, r.pos, r.paragraph) for r in rows)
    assert got == [("i1", 0, "a"), ("i1", 1, "\nb"), ("i1", 2, ""), ("i2", 0, "a\r\n\r\nb"), ("i3", 0, "")]


def _python_stages(spark, data_dir):
    stops = set(par.stop_word_list(tb.read_stop_words(spark, data_dir)))
    rows = tb.read_issues(spark, data_dir).select("series", "issue", "text").collect()
    out = []
    for r in rows:
        for i, p in enumerate(tc.paragraphs(r.text)):
            out.append((r.series, r.issue, i, p))
    return stops, out


@pytest.mark.parametrize("which", ["small", "odd"])
def test_stages_match_rules(spark, small_dir, odd_dir, which):
    data_dir = small_dir if which == "small" else odd_dir
    stops, paras = _python_stages(spark, data_dir)
    norm = Counter((s, i, pos, tc.normalise(p)) for s, i, pos, p in paras)
    got = Counter(tuple(r) for r in jobs.normalise_text(spark, data_dir).collect())
    assert got == norm
    short = Counter((s, i, pos, tc.drop_short(tc.normalise(p))) for s, i, pos, p in paras)
    assert Counter(tuple(r) for r in jobs.remove_short_words(spark, data_dir).collect()) == short
    stop = Counter((s, i, pos, tc.drop_stop(tc.drop_short(tc.normalise(p)), stops)) for s, i, pos, p in paras)
    assert Counter(tuple(r) for r in jobs.remove_stop_words(spark, data_dir).collect()) == stop


@pytest.mark.parametrize("which", ["small", "odd"])
def test_clean_paragraphs_match_rules(spark, small_dir, odd_dir, which):
    data_dir = small_dir if which == "small" else odd_dir
    stops = set(par.stop_word_list(tb.read_stop_words(spark, data_dir)))
    expected = Counter()
    for r in tb.read_issues(spark, data_dir).collect():
        for i, p in enumerate(tc.paragraphs(r.text)):
            c = tc.clean(p, stops)
            if tc.keep(c):
                expected[(r.series, r.issue, r.date, i, tc.comma_format(c))] += 1
    got = Counter(tuple(r) for r in jobs.clean_paragraphs(spark, data_dir).collect())
    assert got == expected


def test_hash_check_values():
    assert tc.bucket("vote") == 49918
    assert tc.bucket("union") == 162028
    assert tc.bucket("senate") == 254905


def test_tfidf_example(spark):
    df = spark.createDataFrame(
        [("a", 0, "vote vote union"), ("b", 0, "vote senate"), ("c", 0, "")],
        "issue string, pos int, cleaned_paragraph string",
    )
    tf = feat.hashed_tf(df, ["issue", "pos"])
    weights = feat.idf_table(tf, 3)
    rows = {(r.issue, r.bucket): r.value for r in feat.tfidf_rows(tf, weights, ["issue", "pos"]).collect()}
    assert rows[("a", 49918)] == pytest.approx(2 * tc.idf(3, 2))
    assert rows[("a", 162028)] == pytest.approx(0.6931, abs=1e-4)
    assert rows[("b", 49918)] == pytest.approx(0.2877, abs=1e-4)
    assert rows[("b", 254905)] == pytest.approx(0.6931, abs=1e-4)
    assert not any(k[0] == "c" for k in rows)


def _python_clean_rows(spark, data_dir):
    stops = set(par.stop_word_list(tb.read_stop_words(spark, data_dir)))
    for r in tb.read_issues(spark, data_dir).collect():
        for i, p in enumerate(tc.paragraphs(r.text)):
            c = tc.clean(p, stops)
            if tc.keep(c):
                yield r.series, r.issue, i, tc.comma_format(c)


def test_tokens_and_hashed_tf_match_rules(spark, odd_dir):
    rows = list(_python_clean_rows(spark, odd_dir))
    expected_tokens = Counter((s, i, p, tuple(tc.tokens(c))) for s, i, p, c in rows)
    got_tokens = Counter((r.series, r.issue, r.pos, tuple(r.words)) for r in jobs.tokens(spark, odd_dir).collect())
    assert got_tokens == expected_tokens
    expected = Counter()
    for s, i, p, c in rows:
        for b, n in Counter(tc.bucket(t) for t in tc.tokens(c)).items():
            expected[(s, i, p, b, n)] += 1
    got = Counter(tuple(r) for r in jobs.hashed_tf(spark, odd_dir).collect())
    assert got == expected


def test_idf_and_tfidf_match_rules(spark, small_dir):
    paragraphs = jobs._labelled_paragraphs(spark, small_dir).collect()
    n = len(paragraphs)
    df_count = Counter()
    per_row = []
    for r in paragraphs:
        counts = Counter(tc.bucket(t) for t in tc.tokens(r.cleaned_paragraph))
        per_row.append((r.series, r.issue, r.pos, counts))
        df_count.update(counts.keys())
    got = {r.bucket: (r.df, r.idf) for r in jobs.idf_weights(spark, small_dir).collect()}
    assert set(got) == set(df_count)
    for b, d in df_count.items():
        assert got[b][0] == d
        assert got[b][1] == pytest.approx(tc.idf(n, d), rel=1e-12)
    expected = Counter()
    for s, i, p, counts in per_row:
        for b, c in counts.items():
            expected[(s, i, p, b, round(c * tc.idf(n, df_count[b]), 9))] += 1
    rows = jobs.tfidf(spark, small_dir).select("series", "issue", "pos", "bucket", F.round("value", 9)).collect()
    assert Counter(tuple(r) for r in rows) == expected


def test_stored_features_match_long_rows(spark, tiny_dir):
    from presswork.plans import dataset as ds

    build = jobs._build(spark, tiny_dir)
    stored = feat.vector_rows(build.paragraphs(), ["issue", "pos", "cleaned_paragraph"], "tfidf")
    paragraphs = build.cleaned().collect()
    n = len(paragraphs)
    df_count = Counter()
    for r in paragraphs:
        df_count.update(set(tc.bucket(t) for t in tc.tokens(r.cleaned_paragraph)))
    for r in stored.collect():
        counts = Counter(tc.bucket(t) for t in tc.tokens(r.cleaned_paragraph))
        assert r.value == pytest.approx(counts[r.bucket] * tc.idf(n, df_count[r.bucket]), rel=1e-9)
    assert build.dataset().where(~((F.col("split") == "test") | F.col("issue_label").isin(0.0, 1.0))).count() == 0
    assert set(build.dataset().columns) >= set(ds.DATASET_COLUMNS)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_joined_stop_word_path_matches_rules(spark, small_dir, odd_dir, which):
    # The stop list given as a DataFrame takes the anti-join path used for lists too large to inline.
    data_dir = small_dir if which == "small" else odd_dir
    stop_table = tb.read_stop_words(spark, data_dir)
    assert isinstance(par.stop_words_for_cleaning(stop_table, max_words=10), type(stop_table))
    stops = set(par.stop_word_list(stop_table))
    expected = Counter()
    for r in tb.read_issues(spark, data_dir).collect():
        for i, p in enumerate(tc.paragraphs(r.text)):
            c = tc.clean(p, stops)
            if tc.keep(c):
                expected[(r.series, r.issue, r.date, i, tc.comma_format(c))] += 1
    joined = par.clean_paragraphs(tb.read_issues(spark, data_dir), par.stop_words_for_cleaning(stop_table, max_words=10))
    assert Counter(tuple(r) for r in joined.collect()) == expected
    shortened = jobs.remove_short_words(spark, data_dir)
    inline = Counter(tuple(r) for r in par.remove_stop_words(shortened, sorted(stops)).collect())
    assert Counter(tuple(r) for r in par.remove_stop_words(shortened, stop_table).collect()) == inline


def test_joined_stop_word_path_without_broadcast(spark, odd_dir, monkeypatch):
    # With a bound of one word the occurring stop words are not marked for broadcast.
    monkeypatch.setattr(par, "MAX_STOP_WORDS", 1)
    stop_table = tb.read_stop_words(spark, odd_dir)
    shortened = jobs.remove_short_words(spark, odd_dir)
    stops = par.stop_word_list(stop_table, max_words=100_000)
    inline = Counter(tuple(r) for r in par.remove_stop_words(shortened, stops).collect())
    joined = par.remove_stop_words(shortened, stop_table)
    assert Counter(tuple(r) for r in joined.collect()) == inline
