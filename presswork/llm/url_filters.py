"""URL verdicts from fixed prefix rules and from mined token combinations.

Prefix rules decide first.  The remaining URLs are judged by association rules:
FP-growth finds combinations of URL tokens that go with blocked pages often
enough (support) and reliably enough (confidence).  A URL has at most one token
of each kind, so the number of frequent combinations is at most
``2 ** kinds / min_support`` and the rule table can be broadcast.

Whether a page counts as blocked for this is judged by its own text (``poor_pages``),
not by the prefix rules: those cover some hosts and languages only, and combinations
mined from them would carry over to all other hosts.
"""

from __future__ import annotations

from pyspark.ml.feature import NGram
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presswork.llm.quality_rules import MAX_REPEATED, MIN_WORDS, REPEAT_WORDS
from presswork.llm.tables import NOT_WORD, ascii_lower, written

# (host, path, verdict): a rule covers the host and its subdomains, below the path.
PREFIX_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
BLOCKED = "verdict=block"
# Parts of a page that aren't shown in it; what is never closed lasts to the end.
HIDDEN = r"(?is)<(script|style|title)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)"
SYMBOLS = "#*$%&|"


def url_host(url: Column) -> Column:
    found = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(ascii_lower(found), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def prefix_rule(host: Column, path: Column, rules=PREFIX_RULES) -> Column:
    """The longest fitting rule as struct(rule, verdict), or NULL."""
    found = None
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: -len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        value = F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))
        found = F.when(fits, value) if found is None else found.when(fits, value)
    return found


def url_tokens(url: Column, host: Column, path: Column) -> Column:
    """At most one token of each of eight kinds; no two kinds share a spelling."""
    labels = F.split(host, r"\.")
    n = F.size(labels)
    segments = F.filter(F.split(path, "/"), lambda s: s != "")

    def token(kind: str, value: Column, there: Column) -> Column:
        return F.when(there, F.concat(F.lit(f"{kind}="), value))

    return F.array_compact(
        F.array(
            token("tld", F.element_at(labels, -1), host != ""),
            token("site", F.concat_ws(".", F.slice(labels, F.greatest(n - 1, F.lit(1)), 2)), n >= 2),
            token("sub", F.get(labels, F.lit(0)), n >= 3),
            token("host", host, host != ""),
            token("dir", F.get(segments, F.lit(0)), F.size(segments) >= 2),
            token("ext", F.regexp_extract(path, r"\.([A-Za-z0-9]{1,5})$", 1), path.rlike(r"\.[A-Za-z0-9]{1,5}$")),
            token("query", F.regexp_extract(url, r"\?([^=&#]*)", 1), F.coalesce(url.contains("?"), F.lit(False))),
            token("scheme", F.regexp_extract(url, r"^([A-Za-z]+)://", 1), F.coalesce(url.rlike("^[A-Za-z]+://"), F.lit(False))),
        )
    )


def poor_pages(pages: DataFrame) -> DataFrame:
    """page_id and ``blocked``, whether the text shown is poor, of ``pages`` (page_id, html).

    A text is poor with fewer than ``MIN_WORDS`` words, with one symbol for every two
    words or more, or if over ``MAX_REPEATED`` of its runs of ``REPEAT_WORDS`` words
    repeat an earlier one.  A page without html isn't judged: ``blocked`` is NULL.
    """
    shown = F.regexp_replace(F.regexp_replace("html", HIDDEN, " "), r"<[^<>]*>", " ")
    texts = pages.select("page_id", F.col("html").isNotNull().alias("judged"), F.coalesce(shown, F.lit("")).alias("text"))
    texts = texts.withColumns({
        "words": F.array_remove(F.split(F.lower("text"), NOT_WORD), ""),
        "symbols": F.length(F.regexp_replace("text", f"[^{SYMBOLS}]+", "")),
    })
    runs = NGram(n=REPEAT_WORDS, inputCol="words", outputCol="runs").transform(texts)
    n, n_runs = F.size("words"), F.size("runs")
    repeats = n_runs - F.size(F.array_distinct("runs"))
    poor = (n < MIN_WORDS) | (2 * F.col("symbols") >= n) | (repeats > MAX_REPEATED * n_runs)
    # Written, as a filter on the verdict would otherwise repeat the work on the text.
    return written(runs.select("page_id", F.when(F.col("judged"), poor).alias("blocked")), "page-quality")


def mine_rules(labelled: DataFrame, min_support: float, min_pages: int, min_confidence: float) -> DataFrame:
    """Token combinations (``items``) that imply a block, with their confidence.

    ``labelled`` has ``tokens`` and boolean ``blocked``.  A combination needs a
    share ``min_support`` of the rows and ``min_pages`` rows at least.  No labelled
    rows, or no reliable combination, give no rules.
    """
    share = min(1.0, max(min_support, min_pages / max(1, labelled.count())))
    baskets = labelled.select(
        F.when(F.col("blocked"), F.array_append("tokens", F.lit(BLOCKED))).otherwise(F.col("tokens")).alias("items")
    )
    model = FPGrowth(itemsCol="items", minSupport=share, minConfidence=min_confidence).fit(baskets)
    return (
        model.associationRules.filter(F.col("consequent") == F.array(F.lit(BLOCKED)))
        .filter(F.col("lift") > 1)
        .select(F.array_sort("antecedent").alias("items"), "confidence")
    )


def match_rules(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """``tokens`` of every set that contains a whole rule, with the best confidence.

    The rules are indexed by token: a set meets a rule when as many of its
    tokens as the rule has items lead to that rule.
    """
    index = rules.select(F.size("items").alias("n"), "items", "confidence", F.explode("items").alias("token"))
    return (
        token_sets.select("tokens", F.explode("tokens").alias("token"))
        .join(F.broadcast(index), "token")
        .groupBy("tokens", "items", "n", "confidence")
        .agg(F.count("*").alias("met"))
        .filter(F.col("met") == F.col("n"))
        .groupBy("tokens")
        .agg(F.max("confidence").alias("confidence"))
    )


def judge_urls(
    pages: DataFrame,
    labels: DataFrame,
    min_support: float = 0.002,
    min_pages: int = 20,
    min_confidence: float = 0.6,
) -> DataFrame:
    """``pages`` (page_id, url) with host, path, rule, verdict and confidence.

    ``labels`` has ``page_id`` and boolean ``blocked``.  ``rule`` is NULL where no
    prefix rule fits; then ``verdict`` is block if a mined combination fits, with
    its ``confidence``, else allow.  A NULL url, or one without ``://``, has empty
    host and path and no tokens, and is allowed.  Every input row is returned,
    repeated ones too.
    """
    url = F.col("url")
    parsed = pages.select("page_id", "url", url_host(url).alias("host"), url_path(url).alias("path"))
    parsed = parsed.withColumn("tokens", url_tokens(url, F.col("host"), F.col("path")))
    parsed = written(parsed.drop("url"), "url-tokens")
    known = labels.filter("blocked IS NOT NULL").groupBy("page_id").agg(F.max("blocked").alias("blocked"))
    labelled = written(parsed.join(known, "page_id").select("tokens", "blocked"), "labelled-urls")
    rules = written(mine_rules(labelled, min_support, min_pages, min_confidence), "url-rules")
    blocked = match_rules(parsed.select("tokens").distinct(), rules)
    fixed = prefix_rule(F.col("host"), F.col("path"))
    return (
        parsed.join(blocked, "tokens", "left")
        .withColumn("fixed", fixed)
        .select(
            "page_id",
            "host",
            "path",
            F.col("fixed.rule").alias("rule"),
            F.coalesce("fixed.verdict", F.when(F.col("confidence").isNotNull(), "block").otherwise("allow")).alias("verdict"),
            F.when(F.col("fixed").isNull(), F.col("confidence")).alias("confidence"),
        )
    )
