"""Paragraph operators: splitting corpus text and cleaning each paragraph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswork.functions import text as tx
from presswork.session import stored, work_dir

# A stop list up to this size is inlined into the cleaning expression as a
# hashed IN set; a larger one stays a DataFrame and is applied by a join.
MAX_STOP_WORDS = 100_000


def _distinct_words(stop_words: DataFrame) -> DataFrame:
    return stop_words.where(F.col("word").isNotNull()).select("word").distinct()


def stop_word_list(stop_words: DataFrame, max_words: int = MAX_STOP_WORDS) -> list[str]:
    """Distinct words of a stop-word table (all lists together), size-checked.

    Raises when the table holds more than ``max_words`` distinct words; use
    :func:`stop_words_for_cleaning` to fall back to the join instead.
    """
    words = bounded_stop_words(stop_words, max_words)
    if words is None:
        raise ValueError(f"stop list holds more than {max_words} words")
    return words


def bounded_stop_words(stop_words: DataFrame, max_words: int = MAX_STOP_WORDS) -> list[str] | None:
    """The sorted distinct words, or None when there are more than ``max_words``.

    At most ``max_words + 1`` words reach the driver.
    """
    rows = _distinct_words(stop_words).limit(max_words + 1).collect()
    if len(rows) > max_words:
        return None
    return sorted(r["word"] for r in rows)


def stop_words_for_cleaning(stop_words: DataFrame, max_words: int = MAX_STOP_WORDS) -> list[str] | DataFrame:
    """The stop list as the cleaning jobs take it.

    A list of words when it is small enough to inline; otherwise the
    distinct-word DataFrame, which the cleaning applies as an anti-join.
    """
    words = bounded_stop_words(stop_words, max_words)
    return _distinct_words(stop_words) if words is None else words


def drop_stop_words_joined(df: DataFrame, text_col: str, stop_words: DataFrame, out_col: str) -> DataFrame:
    """The stop-word stage for stop lists too large to inline, as Spark joins.

    Same result as :func:`presswork.functions.text.drop_stop_words`: each
    row's text is split into chunks, chunks equal to a stop word (exactly,
    case-sensitively) are removed by a left anti-join, and the survivors are
    gathered back per row in their original order, lower-cased and joined
    with single spaces.  Rows are numbered once and stored under the shared
    work folder, so the numbering survives a retried task.  The regrouping
    shuffle is keyed by the row number; an anti-join that cannot broadcast
    is keyed by the chunk, where adaptive execution splits a hot word.
    """
    spark = df.sparkSession
    path = work_dir(spark, "stop-word-stage")
    df.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    staged = spark.read.parquet(path)
    text = F.col(text_col)
    chunks = (
        staged.where(~tx.is_blank(text))
        .select("_row", F.posexplode(F.split(text, " +")).alias("_i", "_chunk"))
        .where(F.col("_chunk") != F.lit(""))
    )
    words = _distinct_words(stop_words).select(F.col("word").alias("_chunk"))
    # Only stop words that occur in the text can remove a chunk.  Those are
    # found on the distinct chunks (hot words collapse in each map task) and
    # stored, so Spark knows their size: while that is small, it broadcasts
    # them and doesn't shuffle the chunk rows by chunk at all.
    present = chunks.select("_chunk").distinct().join(words, "_chunk", "left_semi")
    kept = chunks.join(stored(present, "present-stop-words"), "_chunk", "left_anti")
    rebuilt = kept.groupBy("_row").agg(
        F.lower(
            F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("_i", "_chunk"))), lambda c: c["_chunk"]), " ")
        ).alias("_joined")
    )
    out = staged.join(rebuilt, "_row", "left")
    cleaned = F.when(tx.is_blank(text), text).otherwise(F.coalesce(F.col("_joined"), F.lit("")))
    return out.withColumn(out_col, cleaned).drop("_row", "_joined")


def split_paragraphs(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per paragraph: the text split at every ``\\n\\n``, numbered from 0.

    Nothing is trimmed; empty pieces stay; NULL text gives no rows.
    """
    keep = keep if keep is not None else ["series", "issue", "date"]
    return df.select(
        *keep, F.posexplode(F.split(F.col("text"), tx.PARAGRAPH_BREAK)).alias("pos", "paragraph")
    )


def normalise_text(paragraphs: DataFrame, text_col: str = "paragraph") -> DataFrame:
    return paragraphs.select("series", "issue", "pos", tx.normalise(text_col).alias("text"))


def remove_short_words(normalised: DataFrame) -> DataFrame:
    return normalised.select("series", "issue", "pos", tx.drop_short_words("text").alias("text"))


def remove_stop_words(shortened: DataFrame, stop_words: list[str] | DataFrame) -> DataFrame:
    if isinstance(stop_words, DataFrame):
        cols = ["series", "issue", "pos", "text"]
        return drop_stop_words_joined(shortened.select(*cols), "text", stop_words, "_text").select(
            "series", "issue", "pos", F.col("_text").alias("text")
        )
    return shortened.select("series", "issue", "pos", tx.drop_stop_words("text", stop_words).alias("text"))


def clean_paragraphs(df: DataFrame, stop_words: list[str] | DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Split, clean, filter and comma-format every row's text.

    Each paragraph is cleaned once inside the generator that explodes the
    text, so the keep test and the formatter read the stored result instead
    of re-running the cleaning expression.  Output: ``keep`` columns,
    ``pos`` and ``cleaned_paragraph``; whitespace-only and comma-only
    paragraphs that pass the keep test become ''.  A stop list given as a
    DataFrame (too large to inline) is applied by :func:`drop_stop_words_joined`.
    """
    keep = keep if keep is not None else ["series", "issue", "date"]
    if isinstance(stop_words, DataFrame):
        return _clean_paragraphs_joined(df, stop_words, keep)
    pieces = F.split(F.col("text"), tx.PARAGRAPH_BREAK)
    cleaned = F.transform(
        pieces,
        lambda p, i: F.struct(i.alias("pos"), tx.clean(p, stop_words).alias("cleaned")),
    )
    exploded = df.select(*keep, F.inline(cleaned))
    return exploded.where(tx.has_several_chunks("cleaned")).select(
        *keep, "pos", tx.comma_format("cleaned").alias("cleaned_paragraph")
    )


def _clean_paragraphs_joined(df: DataFrame, stop_words: DataFrame, keep: list[str]) -> DataFrame:
    paragraph = F.col("paragraph")
    shortened = df.select(
        *keep, F.posexplode(F.split(F.col("text"), tx.PARAGRAPH_BREAK)).alias("pos", "paragraph")
    ).select(*keep, "pos", "paragraph", tx.drop_short_words(tx.normalise(paragraph)).alias("_short"))
    dropped = drop_stop_words_joined(shortened, "_short", stop_words, "_dropped")
    cleaned = dropped.select(
        *keep, "pos", F.when(tx.is_blank(paragraph), paragraph).otherwise(F.col("_dropped")).alias("cleaned")
    )
    return cleaned.where(tx.has_several_chunks("cleaned")).select(
        *keep, "pos", tx.comma_format("cleaned").alias("cleaned_paragraph")
    )


# Reference SQL (DuckDB) for splitting issue text into numbered paragraphs.
SPLIT_PARAGRAPHS_SQL = """
SELECT series, issue, date, CAST(generate_subscripts(parts, 1) - 1 AS INTEGER) AS pos, unnest(parts) AS paragraph
FROM (SELECT series, issue, date, string_split(text, chr(10) || chr(10)) AS parts FROM issues WHERE text IS NOT NULL)
"""
