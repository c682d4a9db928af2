"""Hashed TF-IDF features of cleaned paragraphs, as MLlib stages and as tables.

The featuriser is a fixed MLlib chain: ``RegexTokenizer`` (lower-case,
split at ASCII non-word characters), ``HashingTF`` (MurmurHash3 x86 32-bit,
seed 42, into 2^18 buckets) and ``IDF`` (``ln((N + 1) / (df + 1))``, no
minimum document frequency).  The same numbers are also exposed as long
tables of ``(paragraph, bucket, value)`` rows for inspection and checks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IDF, CountVectorizerModel, HashingTF, RegexTokenizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswork.functions.hashing import vector_entries
from presswork.session import stored

NUM_FEATURES = 1 << 18


@dataclass(frozen=True)
class FeatureParams:
    num_features: int = NUM_FEATURES
    token_pattern: str = r"\W"
    min_doc_freq: int = 0
    text_col: str = "cleaned_paragraph"
    words_col: str = "words"
    tf_col: str = "tf"
    features_col: str = "tfidf"


def tokenizer(params: FeatureParams = FeatureParams()) -> RegexTokenizer:
    return RegexTokenizer(
        inputCol=params.text_col,
        outputCol=params.words_col,
        pattern=params.token_pattern,
        gaps=True,
        minTokenLength=1,
        toLowercase=True,
    )


def hashing_tf(params: FeatureParams = FeatureParams()) -> HashingTF:
    return HashingTF(inputCol=params.words_col, outputCol=params.tf_col, numFeatures=params.num_features)


def idf(params: FeatureParams = FeatureParams()) -> IDF:
    return IDF(inputCol=params.tf_col, outputCol=params.features_col, minDocFreq=params.min_doc_freq)


def featuriser(params: FeatureParams = FeatureParams()) -> Pipeline:
    """Tokenise, hash and weight: an unfitted pipeline whose only fitted stage is IDF."""
    return Pipeline(stages=[tokenizer(params), hashing_tf(params), idf(params)])


def fit_featuriser(paragraphs: DataFrame, params: FeatureParams = FeatureParams()) -> PipelineModel:
    """Fit IDF over every given paragraph (one pass, aggregated per bucket)."""
    return featuriser(params).fit(paragraphs)


def tokens(paragraphs: DataFrame, keys: list[str], params: FeatureParams = FeatureParams()) -> DataFrame:
    return tokenizer(params).transform(paragraphs).select(*keys, params.words_col)


def hashed_tf(paragraphs: DataFrame, keys: list[str], params: FeatureParams = FeatureParams()) -> DataFrame:
    """One row per paragraph and non-empty bucket: ``keys, bucket, count``."""
    tf = hashing_tf(params).transform(tokenizer(params).transform(paragraphs))
    return tf.select(*keys, F.inline(vector_entries(params.tf_col))).select(
        *keys, F.col("index").alias("bucket"), F.col("value").cast("bigint").alias("count")
    )


def filled_bucket_counts(paragraphs: DataFrame, keep: list[str], params: FeatureParams = FeatureParams()) -> DataFrame:
    """Stored ``keep`` columns and ``tf``: each paragraph's counts in the buckets that any of them fills.

    Positions follow the buckets' frequency, the commonest first.  Several fits on parts of
    the same paragraphs can share these rows: texts are hashed once for all of them, and
    their gradients hold no bucket that never occurs.
    """
    filled = hashed_tf(paragraphs, [], params).groupBy("bucket").count().orderBy(F.desc("count"), "bucket")
    names = [str(r.bucket) for r in filled.collect()]  # num_features at most
    hashed = hashing_tf(params).transform(tokenizer(params).transform(paragraphs))
    buckets = F.transform(vector_entries(params.tf_col), lambda e: F.array_repeat(e["index"].cast("string"), e["value"].cast("int")))
    counter = CountVectorizerModel.from_vocabulary(names or ["none"], inputCol="buckets", outputCol=params.tf_col)
    return stored(counter.transform(hashed.select(*keep, F.flatten(buckets).alias("buckets"))).drop("buckets"), "bucket-counts")


def idf_table(tf_rows: DataFrame, n_paragraphs: int) -> DataFrame:
    """``bucket, df, idf`` from long term-frequency rows and the paragraph count.

    ``df`` counts the paragraphs with a non-zero count in the bucket; each
    long row is one such paragraph.  The per-bucket aggregate holds at most
    ``num_features`` rows.
    """
    counts = tf_rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("df"))
    n = F.lit(float(n_paragraphs))
    return counts.select(
        "bucket",
        "df",
        F.log((n + F.lit(1.0)) / (F.col("df").cast("double") + F.lit(1.0))).alias("idf"),
    )


def tfidf_rows(tf_rows: DataFrame, idf: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, bucket, value = count * idf``; the weight table has at most 2^18 rows."""
    return tf_rows.join(F.broadcast(idf.select("bucket", "idf")), "bucket").select(
        *keys, "bucket", (F.col("count").cast("double") * F.col("idf")).alias("value")
    )


def vector_rows(df: DataFrame, keys: list[str], vector_col: str) -> DataFrame:
    """Long ``keys, bucket, value`` rows of the stored entries of a vector column."""
    return df.select(*keys, F.inline(vector_entries(vector_col))).select(
        *keys, F.col("index").alias("bucket"), F.col("value")
    )
