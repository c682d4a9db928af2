"""Dataset build: one year of the corpus to labelled, cleaned, featurised paragraphs.

Steps and stored tables (all Parquet under ``out_dir``):

1. ``labels``: label rows derived from the catalogue tags.
2. ``cleaned``: the year's issues joined to their labels, split into
   paragraphs, cleaned, filtered and assigned to train or test by a hash
   of the publisher key.  Writing this table cuts the lineage, so the
   raw text is read and cleaned once for both the IDF fit and the output.
3. ``featuriser``: the fitted tokeniser, hasher and IDF weights (IDF fitted
   over every joined paragraph, both sides and all labels).
4. ``paragraphs``: every joined paragraph with its ``tfidf`` vector,
   partitioned by ``split`` and ``issue_label``.  The train table is the
   ``split=train`` partitions with labels 0 and 1, the test table the
   ``split=test`` partitions; reading either prunes the other partitions.
5. ``class_balance``: paragraph counts per side and label.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.functions.hashing import hash_side
from presswork.functions.labels import PARTY_RULES, LabelRules
from presswork.operators import catalogue as cat
from presswork.operators import corpus as corp
from presswork.operators import features as feat
from presswork.operators.paragraphs import clean_paragraphs, stop_words_for_cleaning
from presswork.session import spread

DATASET_COLUMNS = ["series", "issue", "date", "pos", "metadata", "issue_label", "split", "cleaned_paragraph"]
TRAIN_CLASSES = (0.0, 1.0)


@dataclass(frozen=True)
class DatasetParams:
    year: int = 1869
    split_seed: int = 0
    train_fraction: float = 0.8
    train_classes: tuple[float, ...] = TRAIN_CLASSES
    rules: LabelRules = PARTY_RULES
    features: feat.FeatureParams = field(default_factory=feat.FeatureParams)


def split_column(key: str = "series", params: DatasetParams = DatasetParams()):
    return hash_side(F.col(key), params.split_seed, params.train_fraction)


def kept(df: DataFrame, params: DatasetParams = DatasetParams()) -> DataFrame:
    """Train rows with a trained class, and every test row."""
    return df.where(
        (F.col("split") == F.lit("test")) | F.col("issue_label").isin(*params.train_classes)
    )


def grouped_split(labelled: DataFrame, params: DatasetParams = DatasetParams(), key: str = "series") -> DataFrame:
    """``series, split`` for each distinct publisher key of ``labelled``."""
    return labelled.select(key).distinct().select(key, split_column(key, params).alias("split"))


def labelled_paragraphs(
    issues: DataFrame, labels: DataFrame, stop_words: list[str] | DataFrame, params: DatasetParams = DatasetParams()
) -> DataFrame:
    """Cleaned paragraphs of the year's labelled issues with their side, before the label filter."""
    joined = cat.labelled_corpus(spread(corp.corpus_by_year(issues, params.year)), labels)
    keep = ["series", "issue", "date", "metadata", "issue_label"]
    paragraphs = clean_paragraphs(joined, stop_words, keep=keep)
    return paragraphs.withColumn("split", split_column("series", params)).select(*DATASET_COLUMNS)


@dataclass
class DatasetBuild:
    spark: SparkSession
    root: str
    params: DatasetParams

    @property
    def labels_path(self) -> str:
        return f"{self.root}/labels"

    @property
    def cleaned_path(self) -> str:
        return f"{self.root}/cleaned"

    @property
    def featuriser_path(self) -> str:
        return f"{self.root}/featuriser"

    @property
    def paragraphs_path(self) -> str:
        return f"{self.root}/paragraphs"

    @property
    def class_balance_path(self) -> str:
        return f"{self.root}/class_balance"

    def labels(self) -> DataFrame:
        return self.spark.read.parquet(self.labels_path)

    def cleaned(self) -> DataFrame:
        """Every joined paragraph without features (both sides, all labels)."""
        return self.spark.read.parquet(self.cleaned_path)

    def paragraphs(self) -> DataFrame:
        """Every joined paragraph with ``tfidf`` (both sides, all labels)."""
        stored = self.spark.read.parquet(self.paragraphs_path)
        return stored.select(*DATASET_COLUMNS, self.params.features.features_col)

    def dataset(self) -> DataFrame:
        """The stored dataset: train rows of trained classes and all test rows."""
        return kept(self.paragraphs(), self.params)

    def train(self) -> DataFrame:
        p = self.paragraphs()
        return p.where((F.col("split") == F.lit("train")) & F.col("issue_label").isin(*self.params.train_classes))

    def test(self) -> DataFrame:
        return self.paragraphs().where(F.col("split") == F.lit("test"))

    def featuriser(self) -> PipelineModel:
        return PipelineModel.load(self.featuriser_path)


class EmptyDataset(ValueError):
    """Raised when no paragraph is left to learn features from."""


def class_balance(dataset: DataFrame) -> DataFrame:
    return dataset.groupBy("split", "issue_label").agg(F.count(F.lit(1)).alias("n"))


def build_paragraph_dataset(
    spark: SparkSession,
    issues: DataFrame,
    catalogue: DataFrame,
    stop_words: DataFrame,
    out_dir: str,
    params: DatasetParams = DatasetParams(),
) -> DatasetBuild:
    """Run the dataset build and return handles to its stored tables."""
    build = DatasetBuild(spark, out_dir.rstrip("/"), params)
    cat.tag_labels(catalogue, params.rules).write.parquet(build.labels_path)
    stops = stop_words_for_cleaning(stop_words)
    labelled_paragraphs(issues, build.labels(), stops, params).write.parquet(build.cleaned_path)
    cleaned = build.cleaned()
    if cleaned.isEmpty():
        raise EmptyDataset(f"no issue of {params.year} has a labelled publisher and a paragraph to keep")
    model = feat.fit_featuriser(cleaned, params.features)
    model.write().save(build.featuriser_path)
    featurised = model.transform(cleaned).select(*DATASET_COLUMNS, params.features.features_col)
    featurised.write.partitionBy("split", "issue_label").parquet(build.paragraphs_path)
    class_balance(build.dataset()).write.parquet(build.class_balance_path)
    return build


def _grouped_split_sql() -> str:
    from presswork.operators.catalogue import LABELLED_CORPUS_SQL

    return f"""
SELECT DISTINCT series,
       CASE WHEN CAST(CAST(('0x' || substr(md5('0:' || series), 1, 8)) AS UBIGINT) AS DOUBLE) / 4294967296.0 < 0.8
            THEN 'train' ELSE 'test' END AS split
FROM ({LABELLED_CORPUS_SQL})
"""


# Reference SQL (DuckDB) for the publisher train/test assignment.
GROUPED_SPLIT_SQL = _grouped_split_sql()
