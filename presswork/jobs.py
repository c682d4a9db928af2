"""Named jobs, one per query, each taking ``(spark, data_dir)``.

``data_dir`` holds the archive tables as ``<name>.parquet``: ``issues``,
``catalogue``, ``paragraph_scores`` and ``stop_words``.  Jobs that store
tables write them into a fresh folder under the session's shared
checkpoint folder and return the stored result, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.functions.probability import class_probability, with_probability_columns
from presswork.operators import calibration, comparison, coverage
from presswork.operators import catalogue as cat
from presswork.operators import corpus as corp
from presswork.operators import distributions as dist
from presswork.operators import features as feat
from presswork.operators import groups as grp
from presswork.operators import metrics as met
from presswork.operators import paragraphs as par
from presswork.operators import reports as rep
from presswork.operators import sampling, similarity, terms
from presswork.operators import upsert as ups
from presswork.plans import archive, cross_validation, refresh, tuning
from presswork.plans import dataset as ds
from presswork.plans import end_to_end as e2e
from presswork.plans import reports as report_jobs
from presswork.plans import training as trn
from presswork.session import spread, stored, work_dir
from presswork.sources import schemas
from presswork.sources import tables as tb
from presswork.sources.csv import read_csv, write_csv
from presswork.streaming import clean as stream_clean
from presswork.streaming import score as stream_score
from presswork.streaming import upsert as stream_upsert
from presswork.streaming import votes as stream_votes

YEAR = 1869


def _stops(spark: SparkSession, data_dir: str) -> list[str] | DataFrame:
    return par.stop_words_for_cleaning(tb.read_stop_words(spark, data_dir))


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.tag_labels(tb.read_catalogue(spark, data_dir))


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return tb.read_paragraph_scores(spark, data_dir)


def _p0(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scores(spark, data_dir).select("series", class_probability("probability", 0).alias("p0"))


def _labelled_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned paragraphs of the labelled corpus (both sides, all labels), stored once."""
    paragraphs = ds.labelled_paragraphs(tb.read_issues(spark, data_dir), _labels(spark, data_dir), _stops(spark, data_dir))
    return stored(paragraphs, "labelled-paragraphs")


def _build(spark: SparkSession, data_dir: str) -> ds.DatasetBuild:
    return ds.build_paragraph_dataset(
        spark,
        tb.read_issues(spark, data_dir),
        tb.read_catalogue(spark, data_dir),
        tb.read_stop_words(spark, data_dir),
        work_dir(spark, "dataset"),
    )


# Corpus and directory


def corpus_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return corp.corpus_by_year(tb.read_issues(spark, data_dir), YEAR)


def dedupe_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored(corp.dedupe_issues(tb.read_issues(spark, data_dir)), "current-issues")


def validate_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    accepted, rejected = corp.validate_issues(tb.read_issues(spark, data_dir))
    root = work_dir(spark, "issues-validation")
    accepted.write.parquet(f"{root}/clean")
    rejected.write.parquet(f"{root}/quarantine")
    return spark.read.parquet(f"{root}/quarantine")


def archive_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.archive_gaps(tb.read_issues(spark, data_dir))


def tag_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored(_labels(spark, data_dir), "labels")


def tag_labels_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.tag_labels_unique(_labels(spark, data_dir))


def validate_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    accepted, rejected = cat.validate_catalogue(tb.read_catalogue(spark, data_dir), tb.read_issues(spark, data_dir))
    root = work_dir(spark, "catalogue-validation")
    accepted.write.parquet(f"{root}/clean")
    rejected.write.parquet(f"{root}/quarantine")
    return spark.read.parquet(f"{root}/quarantine")


def catalogue_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    path = write_csv(tb.read_catalogue(spark, data_dir), work_dir(spark, "catalogue-csv"))
    return read_csv(spark, path, schemas.CATALOGUE)


def labelled_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.labelled_corpus(corpus_by_year(spark, data_dir), _labels(spark, data_dir))


# Paragraph text


def split_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    return par.split_paragraphs(tb.read_issues(spark, data_dir))


def normalise_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return par.normalise_text(spread(split_paragraphs(spark, data_dir)))


def remove_short_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return par.remove_short_words(normalise_text(spark, data_dir))


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return par.remove_stop_words(remove_short_words(spark, data_dir), _stops(spark, data_dir))


def clean_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    return par.clean_paragraphs(spread(tb.read_issues(spark, data_dir)), _stops(spark, data_dir))


# Dataset, features and model


def grouped_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return ds.grouped_split(labelled_corpus(spark, data_dir))


def build_paragraph_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build(spark, data_dir).dataset().select(*ds.DATASET_COLUMNS)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return ds.class_balance(ds.kept(_labelled_paragraphs(spark, data_dir)))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes of one dataset build, from a single aggregate over stacked narrow rows."""
    issues = tb.read_issues(spark, data_dir)
    labels = _labels(spark, data_dir)
    year_rows = corp.corpus_by_year(issues, YEAR).select(
        F.lit("year").alias("kind"), F.lit(None).cast("string").alias("series"),
        F.lit(None).cast("string").alias("split"), F.lit(None).cast("double").alias("label"),
    )
    labelled = cat.labelled_corpus(corp.corpus_by_year(issues, YEAR), labels).select(
        F.lit("labelled").alias("kind"), "series", ds.split_column("series").alias("split"),
        F.lit(None).cast("double").alias("label"),
    )
    paragraphs = _labelled_paragraphs(spark, data_dir).select(
        F.lit("paragraph").alias("kind"), F.lit(None).cast("string").alias("series"),
        F.lit(None).cast("string").alias("split"), F.col("issue_label").alias("label"),
    )
    stacked = year_rows.unionByName(labelled).unionByName(paragraphs)
    kind = F.col("kind")
    is_para = kind == F.lit("paragraph")
    return stacked.agg(
        F.count_if(kind == F.lit("year")).alias("n_year_rows"),
        F.count_if(kind == F.lit("labelled")).alias("n_labelled_rows"),
        F.countDistinct(F.when(kind == F.lit("labelled"), F.col("series"))).alias("n_series"),
        F.countDistinct(
            F.when((kind == F.lit("labelled")) & (F.col("split") == F.lit("train")), F.col("series"))
        ).alias("n_train_series"),
        F.count_if(is_para).alias("n_paragraphs"),
        *[F.count_if(is_para & (F.col("label") == F.lit(float(c)))).alias(f"n_label{c}") for c in range(4)],
    )


def tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.tokens(clean_paragraphs(spark, data_dir), ["series", "issue", "pos"])


def hashed_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.hashed_tf(clean_paragraphs(spark, data_dir), ["series", "issue", "pos"])


def _tf_of_dataset(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    paragraphs = _labelled_paragraphs(spark, data_dir)
    keys = ["series", "issue", "pos"]
    return stored(feat.hashed_tf(paragraphs, keys), "dataset-tf"), paragraphs.count()


def idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    tf, n = _tf_of_dataset(spark, data_dir)
    return feat.idf_table(tf, n)


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    tf, n = _tf_of_dataset(spark, data_dir)
    return feat.tfidf_rows(tf, feat.idf_table(tf, n), ["series", "issue", "pos"])


def train_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    build = _build(spark, data_dir)
    model = trn.train_classifier(build, f"{build.root}/model")
    return trn.training_summary(build, model)


def score_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    build, model_path = _saved_model(spark, data_dir)
    loaded = trn.load_for_scoring(spark, model_path)
    scored = trn.score_stored(loaded, build.dataset(), ["series", "issue", "pos", "issue_label"])
    return stored(scored, "scores").select("series", "issue", "pos", "issue_label", "p0", "p1", "max_prob", "prediction")


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    build = _build(spark, data_dir)
    return trn.model_roundtrip(build)


def train_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    build = _build(spark, data_dir)
    scored, path = trn.train_and_score(build, build.root)
    met.metric_report(scored).write.parquet(f"{build.root}/metric_report")
    return scored.select("series", "issue", "pos", "split", "issue_label", "p0", "p1", "max_prob", "prediction")


def end_to_end_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    return e2e.end_to_end(
        spark,
        tb.read_issues(spark, data_dir),
        tb.read_catalogue(spark, data_dir),
        tb.read_stop_words(spark, data_dir),
        work_dir(spark, "end-to-end"),
    )


def archive_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """A whole run in one folder; the directory goes through a CSV file, as publishers deliver it."""
    directory = write_csv(tb.read_catalogue(spark, data_dir), work_dir(spark, "directory"))
    return archive.archive_run(
        spark, tb.read_issues(spark, data_dir), directory, tb.read_stop_words(spark, data_dir), work_dir(spark, "archive-run")
    )


def score_unseen_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Other years and unlabelled publishers, scored by the model of a finished run."""
    build, model_path = _saved_model(spark, data_dir)
    return archive.score_unseen(
        tb.read_issues(spark, data_dir), build.labels(), _stops(spark, data_dir), model_path, f"{build.root}/unseen"
    )


def cross_validate_publishers(spark: SparkSession, data_dir: str) -> DataFrame:
    return cross_validation.cross_validate(_labelled_paragraphs(spark, data_dir), work_dir(spark, "cross-validation"))


def party_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return terms.party_terms(_labelled_paragraphs(spark, data_dir))


def refresh_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive's loads, one after another, into a table of current paragraphs."""
    table, stops = refresh.paragraph_table(spark, work_dir(spark, "paragraphs")), _stops(spark, data_dir)
    for load in refresh.loads_by_quarter(tb.read_issues(spark, data_dir)):
        refresh.refresh(table, load, stops)
    return refresh.current_paragraphs(table)


def _saved_model(spark: SparkSession, data_dir: str) -> tuple[ds.DatasetBuild, str]:
    """A dataset build, and the folder of the classifier trained on it."""
    build = _build(spark, data_dir)
    trn.train_classifier(build, f"{build.root}/model")
    return build, f"{build.root}/model"


def refresh_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive's loads, one after another, scored by a saved model into current verdicts."""
    build, model_path = _saved_model(spark, data_dir)
    table, stops = refresh.paragraph_table(spark, f"{build.root}/current"), _stops(spark, data_dir)
    model = trn.load_for_scoring(spark, model_path)
    verdicts = refresh.current_verdicts(table)
    for load in refresh.loads_by_quarter(tb.read_issues(spark, data_dir)):
        verdicts = refresh.refresh_verdicts(table, load, stops, model, work_dir(spark, "verdicts"))
    return verdicts


def tune_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return tuning.tune_classifier(_labelled_paragraphs(spark, data_dir), work_dir(spark, "tuning"))


def explain_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    build, model_path = _saved_model(spark, data_dir)
    return terms.explain_verdicts(ds.kept(build.cleaned()), trn.load_for_scoring(spark, model_path))


def similar_publishers(spark: SparkSession, data_dir: str) -> DataFrame:
    year = par.clean_paragraphs(spread(corpus_by_year(spark, data_dir)), _stops(spark, data_dir), keep=["series"])
    return similarity.similar_publishers(stored(year, "year-paragraphs"), tag_labels_unique(spark, data_dir))


# Scoring-run reports


def probability_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_probability_columns(_scores(spark, data_dir)).select(
        "series", "issue", "pos", "issue_label", "scored_at", "p0", "p1", "max_prob", "prediction"
    )


def confident_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.confident_rows(_scores(spark, data_dir))


def top_confident(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored(rep.top_confident(_scores(spark, data_dir)), "top-confident").orderBy("rank")


def mistakes(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored(rep.mistakes(_scores(spark, data_dir)), "mistakes")


def majority_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.majority_vote(_scores(spark, data_dir))


def vote_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored(rep.vote_summary(rep.majority_vote(_scores(spark, data_dir))), "vote-summary")


def indexed_votes_export(spark: SparkSession, data_dir: str) -> DataFrame:
    indexed = rep.indexed_votes(rep.majority_vote(_scores(spark, data_dir)))
    path = write_csv(indexed, work_dir(spark, "votes-csv"))
    return read_csv(spark, path, schemas.INDEXED_VOTES)


def issue_vote_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.issue_vote_accuracy(_scores(spark, data_dir))


def issue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_jobs.issue_report(_scores(spark, data_dir), work_dir(spark, "issue-report"))


def group_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    return grp.group_verdict(_scores(spark, data_dir))


def group_mean_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return grp.group_mean_score(_scores(spark, data_dir))


def rank_in_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return grp.rank_in_group(_scores(spark, data_dir))


def group_representative(spark: SparkSession, data_dir: str) -> DataFrame:
    return grp.group_representative(_scores(spark, data_dir))


def top_k_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return grp.top_k_per_group(_scores(spark, data_dir), k=5)


def monthly_leaning(spark: SparkSession, data_dir: str) -> DataFrame:
    return grp.monthly_leaning(_scores(spark, data_dir))


def per_series_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return grp.per_series_accuracy(_scores(spark, data_dir))


def series_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return grp.series_label_agreement(_scores(spark, data_dir))


def series_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_jobs.series_report(_scores(spark, data_dir), work_dir(spark, "series-report"))


def annotation_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.annotation_sample(_scores(spark, data_dir))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return comparison.compare_models(_scores(spark, data_dir))


# Metrics


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return calibration.calibration_curve(_scores(spark, data_dir))


def confidence_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    return calibration.confidence_tradeoff(_scores(spark, data_dir))


def recalibrated_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return calibration.recalibrated_scores(_scores(spark, data_dir))


def class_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return met.class_scores(_scores(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return met.confusion_matrix(_scores(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return met.roc_curve(_scores(spark, data_dir))


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return met.pr_curve(_scores(spark, data_dir))


def auc_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    return met.auc_roc(_scores(spark, data_dir))


def auc_pr(spark: SparkSession, data_dir: str) -> DataFrame:
    return met.auc_pr(_scores(spark, data_dir))


def multiclass_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return met.multiclass_metrics(_scores(spark, data_dir))


def binned_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return met.binned_auc(_scores(spark, data_dir))


def metric_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return met.metric_report(_scores(spark, data_dir))


def split_metric_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return met.split_metric_report(_scores(spark, data_dir))


# Distributions


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.histogram(_p0(spark, data_dir), "p0")


def score_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.density(_p0(spark, data_dir), "p0")


def score_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.score_bands(_p0(spark, data_dir).where(F.col("p0").isNotNull()), "p0")


def group_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.grouped_histogram(_p0(spark, data_dir), "p0", ["series"])


def series_month_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    p0 = _scores(spark, data_dir).select(
        "series", F.trunc("date", "month").alias("month"), class_probability("probability", 0).alias("p0")
    )
    return dist.grouped_histogram(p0, "p0", ["series", "month"])


def top_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.histogram(top_confident(spark, data_dir), "p0")


def mistake_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.histogram(rep.confident(_scores(spark, data_dir)).where(rep.is_mistake()), "p0")


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.approx_quantiles(_p0(spark, data_dir), "p0", ["series"])


# Merging and streams


def upsert_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_dir(spark, "current-scores")
    return ups.upsert_batches(spark, root, [_scores(spark, data_dir)])


def stream_upsert_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_upsert.run(spark, tb.table_path(data_dir, "paragraph_scores"), work_dir(spark, "stream-upsert"))


def stream_clean_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_clean.run(
        spark, tb.table_path(data_dir, "issues"), _stops(spark, data_dir), work_dir(spark, "stream-clean")
    )


def stream_issue_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_votes.run(spark, tb.table_path(data_dir, "paragraph_scores"), work_dir(spark, "stream-votes"))


def stream_score_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    build, model_path = _saved_model(spark, data_dir)
    return stream_score.run(
        spark,
        tb.table_path(data_dir, "issues"),
        build.labels(),
        _stops(spark, data_dir),
        model_path,
        work_dir(spark, "stream-score"),
    )

