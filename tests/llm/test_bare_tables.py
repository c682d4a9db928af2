"""Every document job, and the pipeline, on tables without rows and on rows without values."""

import os

import pytest

import corpus_pipeline
from presswork.llm import jobs

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id string, text string",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>",
}
# Jobs that return a row for every row of their table.
ROW_BY_ROW = [
    jobs.substring_removal,
    jobs.url_verdicts,
    jobs.quality_screen,
    jobs.near_duplicates,
    jobs.line_quality_scores,
    jobs.license_labels,
    jobs.source_mix,
    jobs.language_labels,
    jobs.training_shards,
    jobs.benchmark_overlap,
    jobs.packed_sequences,
]


def _written(spark, folder, ids) -> str:
    for name, layout in TABLES.items():
        rows = [(str(i) if name == "benchmark" else i, *[None] * layout.count(",")) for i in ids]
        spark.createDataFrame(rows, layout).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return str(folder)


@pytest.fixture(scope="module")
def no_rows(spark, tmp_path_factory):
    return _written(spark, tmp_path_factory.mktemp("no-rows"), [])


@pytest.fixture(scope="module")
def no_values(spark, tmp_path_factory):
    return _written(spark, tmp_path_factory.mktemp("no-values"), [1, 2, 3])


@pytest.mark.parametrize("job", [*ROW_BY_ROW, jobs.embedding_clusters, corpus_pipeline.run], ids=lambda job: job.__name__)
def test_tables_without_rows_give_none(spark, no_rows, job):
    assert job(spark, no_rows).collect() == []


@pytest.mark.parametrize("job", ROW_BY_ROW, ids=lambda job: job.__name__)
def test_rows_without_values_are_kept(spark, no_values, job):
    assert sorted(r[0] for r in job(spark, no_values).collect()) == [1, 2, 3]


def test_clusters_and_pipeline_without_values(spark, no_values):
    assert jobs.embedding_clusters(spark, no_values).collect() == []
    # The three texts are equal, so one of them stays at most.
    assert corpus_pipeline.run(spark, no_values).count() <= 1
