"""Score corpus rows as they arrive with a saved classifier.

Arriving rows dated in the year are joined to the static label table,
split and cleaned, then featurised and scored by the stored pipeline
(saved IDF weights and classifier, never refitted).  Each micro-batch is
scored as a static DataFrame inside ``foreachBatch`` and written as its own
part of the stored table; a batch replayed after a failure has the same id and
input files, so it takes the place of its earlier output and restarts are exact.
A batch with fewer splits than cores is spread first, and a stop list too
large to inline is applied by joins.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from presswork.operators import corpus as corp
from presswork.operators import model as mdl
from presswork.operators.paragraphs import clean_paragraphs
from presswork.session import spread
from presswork.sources import schemas
from presswork.sources.bucketed import PartedTable
from presswork.streaming import read_stream, run_available

OUTPUT = T.StructType(
    [
        schemas.ISSUES["series"],
        schemas.ISSUES["issue"],
        T.StructField("pos", T.IntegerType()),
        schemas.ISSUES["loaded_at"],
        *(T.StructField(c, T.DoubleType()) for c in ("p0", "p1", "prediction")),
    ]
)


def scored_stream(
    issues: DataFrame, labels: DataFrame, stop_words: list[str] | DataFrame, model: PipelineModel, year: int = 1869
) -> DataFrame:
    dated = corp.year_range(issues, year)
    joined = dated.join(labels.select("series"), "series", "inner")
    paragraphs = clean_paragraphs(joined, stop_words, keep=["series", "issue", "loaded_at"])
    return mdl.score_text(model, paragraphs).select(*OUTPUT.names)


def start(
    spark: SparkSession,
    source: str,
    labels: DataFrame,
    stop_words: list[str] | DataFrame,
    model_path: str,
    out_dir: str,
    max_files: int | None = None,
) -> PartedTable:
    model = mdl.load_model(model_path)
    stream = read_stream(spark, source, schemas.ISSUES, max_files)
    table = PartedTable(spark, f"{out_dir}/scores", OUTPUT, "batch_id")

    def write(batch: DataFrame, batch_id: int) -> None:
        table.write(scored_stream(spread(batch), labels, stop_words, model).withColumn("batch_id", F.lit(batch_id)))

    run_available(stream.writeStream.foreachBatch(write), f"{out_dir}/checkpoint")
    return table


def run(
    spark: SparkSession,
    source: str,
    labels: DataFrame,
    stop_words: list[str] | DataFrame,
    model_path: str,
    out_dir: str,
    max_files: int | None = None,
) -> DataFrame:
    return start(spark, source, labels, stop_words, model_path, out_dir, max_files).read()
