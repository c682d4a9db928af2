"""Physical-plan properties the jobs rely on to scale.

Each test reads the executed plan of a job over the small tables and checks
one property: the date range reaches the Parquet scan, hot paths run
without Python UDFs, the label side of the corpus join is broadcast after
its size check, top-k per publisher is limited inside each map task before
the shuffle, and publisher aggregates combine partially before the shuffle.
"""

from __future__ import annotations

import pytest

from presswork import jobs
from presswork.operators import groups
from presswork.plans import end_to_end
from presswork.session import stored

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def _final(df) -> str:
    """Executed plan text after adaptive execution settled it."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_year_filter_is_pushed_to_the_scan(spark, small_dir):
    plan = _executed(jobs.corpus_by_year(spark, small_dir))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,1869-01-01), LessThan(date,1870-01-01)]" in plan


def test_year_scan_reads_only_the_needed_columns(spark, small_dir):
    plan = _executed(jobs.corpus_by_year(spark, small_dir))
    assert "ReadSchema: struct<series:string,issue:string,date:date,text:string>" in plan
    assert "loaded_at" not in plan.split("ReadSchema:")[1].split("\n")[0]


@pytest.mark.parametrize("name", ["clean_paragraphs", "normalise_text", "remove_stop_words", "tokens", "labelled_corpus"])
def test_text_jobs_run_without_python(spark, small_dir, name):
    plan = _final(getattr(jobs, name)(spark, small_dir))
    for op in PYTHON_OPERATORS:
        assert op not in plan, f"{name} plans {op}"


def test_label_join_is_a_broadcast(spark, small_dir):
    plan = _final(jobs.labelled_corpus(spark, small_dir))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_top_k_is_limited_before_the_shuffle(spark, small_dir):
    plan = _final(jobs.top_k_per_group(spark, small_dir))
    # The partial limit runs in each map task, below the shuffle on the key.
    exchange = plan.index("Exchange hashpartitioning(series")
    assert "row_number(), 5, Partial" in plan[exchange:]
    assert "row_number(), 5, Final" in plan[:exchange]


@pytest.mark.parametrize("name", ["group_representative", "group_verdict", "majority_vote", "per_series_accuracy"])
def test_group_aggregates_combine_before_the_shuffle(spark, small_dir, name):
    plan = _final(getattr(jobs, name)(spark, small_dir))
    # A partial aggregate sits below the exchange and a final one above it.
    assert plan.count("HashAggregate") + plan.count("ObjectHashAggregate") + plan.count("SortAggregate") >= 2
    assert "Exchange hashpartitioning" in plan


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_label_join_starts_no_job(spark, small_dir):
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("planning", "planning")
    jobs.labelled_corpus(spark, small_dir).explain()
    started = tracker.getJobIdsForGroup("planning")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert not list(started)


@pytest.mark.parametrize("name", ["roc_curve", "pr_curve", "auc_roc", "metric_report", "binned_auc"])
def test_curves_run_without_python(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    assert not any(op in plan for op in PYTHON_OPERATORS)


def test_density_shuffles_sums_only(spark, small_dir):
    plan = _plan(jobs.score_density(spark, small_dir))
    assert "Exchange SinglePartition" in plan and "hashpartitioning" not in plan and "Generate explode" not in plan


def test_representatives_are_picked_without_their_text(spark, small_dir, monkeypatch):
    plans = []
    monkeypatch.setattr(groups, "stored", lambda df, name: plans.append(_plan(df)) or stored(df, name))
    jobs.group_representative(spark, small_dir)
    end_to_end.publisher_verdicts(jobs._scores(spark, small_dir))
    assert len(plans) == 2 and not any("cleaned_paragraph" in plan for plan in plans)


def test_group_histograms_need_no_global_sort(spark, small_dir):
    plan = _final(jobs.group_histograms(spark, small_dir))
    assert "Exchange SinglePartition" not in plan
    assert "rangepartitioning" not in plan
