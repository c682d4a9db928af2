"""Mix sources to target weights by fitting token budgets exactly.

Every source gets a share of all tokens by its weight.  Its documents are counted
by exact token length; each length gives its proportional number of documents,
and bounded-knapsack dynamic programming over the left copies fits the remaining
budget to the token.  Documents of a length are then picked in seeded order.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from presswork.llm.tables import written

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
# Budget left to the dynamic programme; its bit sets have twice as many bits.
EXACT_BUDGET = 1 << 16
# Documents of one length and source that one task ranks.
RANKED_ROWS = 200_000


def source_targets(totals: DataFrame, weights=WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``totals`` (source, source_size; a row per source) with ``target``.

    Sources in code-point order, NULL last, take ``weights`` in turn.  A target
    stops at ``max_repeats`` times the source; what that leaves goes to the others
    by weight, until none is above its limit.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(ordered) - 1) % len(weights)
    cap = F.col("source_size") * max_repeats
    rows = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1)).withColumn("cap", cap)
    # In order of cap by weight, a source is capped if the rate that the ones
    # before it leave for the rest would take it above its cap.
    fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()

    def rate(capped_size, capped_weight):
        weight = F.sum("weight").over(whole) - capped_weight
        return F.when(weight > 0, (F.sum("source_size").over(whole) - capped_size) / weight).otherwise(0.0)

    sums = [F.coalesce(F.sum(c).over(before), F.lit(0)) for c in ("cap", "weight")]
    rows = rows.withColumn("capped", rate(*sums) * F.col("weight") > F.col("cap"))
    sums = [F.coalesce(F.sum(F.when(F.col("capped"), F.col(c))).over(whole), F.lit(0)) for c in ("cap", "weight")]
    target = F.when(F.col("capped"), F.col("cap")).otherwise(rate(*sums) * F.col("weight"))
    return rows.select("source", "source_size", target.cast("double").alias("target"))


def nearest_sum(lengths: list[int], copies: list[int], budget: int) -> list[int]:
    """How many of each length to take so that their sum comes nearest ``budget``.

    Bounded knapsack over bit sets: bit s of a set says that s can be reached.
    Copies are split into powers of two; the sets are walked back for the choice.
    """
    limit = (1 << (2 * budget + 1)) - 1
    sets, parts, reached = [1], [], 1
    for i, (length, n) in enumerate(zip(lengths, copies, strict=True)):
        n, step = min(n, 2 * budget // length), 1
        while n > 0 and not reached >> budget & 1:
            take = min(step, n)
            more = reached | reached << (take * length) & limit
            if more != reached:
                sets.append(more)
                parts.append((i, take))
                reached = more
            n, step = n - take, step * 2
    below = (reached & ((1 << (budget + 1)) - 1)).bit_length() - 1
    above = reached >> budget
    over = (above & -above).bit_length() - 1 if above else None
    total = below if over is None or budget - below <= over else budget + over
    chosen = [0] * len(lengths)
    for k in range(len(parts) - 1, -1, -1):
        if not sets[k] >> total & 1:
            i, take = parts[k]
            chosen[i] += take
            total -= take * lengths[i]
    return chosen


def fit_source(counts: pd.DataFrame) -> pd.DataFrame:
    """For each length of one source: ``rounds`` of all documents and ``extra`` single ones."""
    counts = counts.sort_values("size", ascending=False).reset_index(drop=True)
    total, target = int(counts["source_size"].iloc[0]), float(counts["target"].iloc[0])
    counts["rounds"], counts["extra"] = 0, 0
    if total:
        rounds = int(target // total)
        budget = round(target - rounds * total)
        sizes, n = counts["size"].tolist(), counts["n"].tolist()
        extra = [k * budget // total if size else 0 for size, k in zip(sizes, n, strict=True)]
        left = budget - sum(a * b for a, b in zip(sizes, extra, strict=True))
        for i, size in enumerate(sizes):
            if left > EXACT_BUDGET and size:
                # Documents longer than the budget must not go beyond what is left.
                more = min(n[i] - extra[i], -((EXACT_BUDGET - left) // size) if size <= EXACT_BUDGET else left // size)
                extra[i] += more
                left -= more * size
        # If only longer documents remain, their lengths are measured in larger units.
        unit = max(1, -(-left // EXACT_BUDGET))
        usable = [i for i, size in enumerate(sizes) if 0 < size <= 2 * left and n[i] > extra[i]]
        chosen = nearest_sum([max(1, round(sizes[i] / unit)) for i in usable], [n[i] - extra[i] for i in usable], left // unit)
        for i, more in zip(usable, chosen, strict=True):
            extra[i] += more
        counts["rounds"], counts["extra"] = rounds, extra
    return counts[["source", "size", "source_size", "target", "n", "rounds", "extra"]]


def mix_sources(
    docs: DataFrame,
    size: Column,
    weights=WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    seed: int = 29,
    ranked_rows: int = RANKED_ROWS,
) -> DataFrame:
    """``row`` (all columns of a row of ``docs``), ``size``, ``source_size``, ``target`` and ``copies``.

    ``size`` gives the tokens of each row (NULL counts as 0).  ``copies``, from 0 to
    ``max_repeats``, says how often the mix takes the row.  Rows without tokens are taken
    as often as the source has whole rounds.  The same rows give the same mix.  Rows
    equal in id and content are taken apart.
    """
    draw = F.shiftrightunsigned(F.xxhash64(F.col("doc_id"), F.lit(seed)), 11) / float(1 << 53)
    rows = docs.select(F.struct("*").alias("row"), "source", "doc_id", F.coalesce(size, F.lit(0)).cast("long").alias("size"), draw.alias("draw"))
    counts = written(rows.groupBy("source", "size").agg(F.count("*").alias("n")), "length-counts")
    totals = counts.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = source_targets(totals, weights, max_repeats)
    plan = counts.join(targets, counts["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    plan = plan.groupBy("source").applyInPandas(
        fit_source, "source string, size long, source_size long, target double, n long, rounds int, extra long"
    )
    plan = written(plan, "length-plan").withColumnsRenamed({"source": "planned_source", "size": "planned_size"})
    joined = (
        rows.join(plan, F.col("source").eqNullSafe(F.col("planned_source")) & (F.col("size") == F.col("planned_size")))
        .drop("planned_source", "planned_size")
        .withColumn("part", F.floor(F.col("draw") * F.ceil(F.col("n") / ranked_rows)))
    )
    # A length that very many documents share is ranked in parts by ranges of the
    # draw.  There is a row here for every ``ranked_rows`` documents at most.
    group = ["source", "size"]
    at = F.struct(F.coalesce("source", F.lit("")), F.col("source").isNull(), "size", "part").alias("at")
    earlier = Window.partitionBy(*group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        joined.filter(F.col("n") > ranked_rows)
        .groupBy(*group, "part")
        .agg(F.count("*").alias("own"))
        .select(at, F.coalesce(F.sum("own").over(earlier), F.lit(0)).alias("before"))
    )
    rank = F.row_number().over(Window.partitionBy(*group, "part").orderBy("draw", "doc_id"))
    ranked = joined.select("row", "size", "source_size", "target", "rounds", "extra", rank.alias("rank"), at)
    taken = F.col("rank") + F.coalesce("before", F.lit(0)) <= F.col("extra")
    return ranked.join(F.broadcast(parts), "at", "left").select(
        "row", "size", "source_size", "target", (F.col("rounds") + taken.cast("int")).alias("copies")
    )
