"""Mixes sources to target weights by fitting each source's word budget exactly.

Documents are counted by exact length.  A source's budget is filled with whole
passes over it, then with the same share of every length, and the small rest is
closed by a bounded subset-sum search over the lengths still left.  Which documents
of a length are taken follows a seeded order, so reruns agree.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregauge.llm.stages import free_name, ranked, stored
from faregauge.operators.joins import bounded_broadcast

WEIGHTS = (3.0, 1.0, 2.0)
TOTAL_SHARE = 1.5
MOST_REPEATS = 2
EXACT_REST = 1 << 16  # rests up to this many words are fitted exactly


def targets(sizes: dict, weights=WEIGHTS, total_share: float = TOTAL_SHARE, most: float = MOST_REPEATS) -> dict:
    """Word budget of each source.

    Sources in code-point order, null last, take the weights in turn.  A budget
    stops at ``most`` times its source; the excess goes to the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    out, free, left = {}, set(order), total_share * sum(sizes.values())
    while free:
        unit = left / sum(weight[s] for s in order if s in free)
        full = [s for s in order if s in free and unit * weight[s] > most * sizes[s]]
        if not full:
            return out | {s: unit * weight[s] for s in free}
        for s in full:
            out[s] = float(most * sizes[s])
            left -= out[s]
            free.discard(s)
    return out


def fit_rest(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their sum comes as near below ``budget`` as it can.

    Longest first down to ``EXACT_REST``, then a bounded knapsack over reachable sums.
    """
    take = np.zeros(len(lengths), dtype=np.int64)
    order = np.argsort(-lengths, kind="stable")
    for k in order:
        if budget <= EXACT_REST:
            break
        take[k] = min(counts[k], (budget - EXACT_REST // 2) // lengths[k]) if lengths[k] else 0
        take[k] = max(take[k], 0)
        budget -= int(take[k] * lengths[k])
    budget = min(budget, EXACT_REST)
    # A sum is reached by adding copies[sum] documents of length number via[sum] to an earlier sum.
    via = np.full(budget + 1, -1, dtype=np.int64)
    copies = np.zeros(budget + 1, dtype=np.int64)
    reached = np.zeros(budget + 1, dtype=bool)
    reached[0] = True
    for k in order:
        size, free = int(lengths[k]), int(counts[k] - take[k])
        if not 0 < size <= budget or not free:
            continue
        if reached[budget]:
            break
        before = reached.copy()
        for n in range(1, min(free, budget // size) + 1):
            new = np.flatnonzero(before[: budget + 1 - n * size]) + n * size
            new = new[~reached[new]]
            reached[new], via[new], copies[new] = True, k, n
    best = int(np.flatnonzero(reached)[-1])
    while best:
        k, n = via[best], copies[best]
        take[k] += n
        best -= int(n * lengths[k])
    return take


def _plan(rows: pd.DataFrame) -> pd.DataFrame:
    """For one source: each length's count becomes whole passes and a number taken once more."""
    rows = rows.sort_values("size").reset_index(drop=True)
    lengths, counts = rows["size"].to_numpy(np.int64), rows["n"].to_numpy(np.int64)
    total, target = int((lengths * counts).sum()), float(rows["target"].iloc[0])
    passes = int(target // total) if total else 0
    budget = int(round(target - passes * total))
    extra = np.floor(counts * (budget / total)).astype(np.int64) if total else np.zeros_like(counts)
    extra += fit_rest(lengths, counts - extra, max(0, budget - int((extra * lengths).sum())))
    return rows.assign(passes=passes, extra=extra)[["source", "size", "target", "source_size", "passes", "extra"]]


def _sized(documents: DataFrame, seed: int) -> DataFrame:
    """Adds _size (words) and _order (a seeded 64-bit hash of id and text)."""
    words = F.regexp_count(F.col("text"), F.lit(r"[^\x20\x09-\x0D]+"))
    return documents.withColumns({"_size": F.coalesce(words, F.lit(0)).cast("long"),
                                  "_order": F.xxhash64(F.lit(seed), "doc_id", "text")})


def _choices(sized: DataFrame) -> DataFrame:
    """A row per source and length: target, source_size, passes, and last, the order of the last one taken once more."""
    lengths = stored(sized.groupBy(F.col("_source").alias("source"), F.col("_size").alias("size"))
                     .agg(F.count("*").alias("n")), "mix-lengths")
    sizes = {r["source"]: int(r["words"]) for r in
             lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("words")).collect()}
    goals = targets(sizes)
    budgets = sized.sparkSession.createDataFrame([(s, sizes[s], float(goals[s])) for s in sizes],
                                                 "of string, source_size long, target double")
    plan = (lengths.join(bounded_broadcast(budgets), F.col("source").eqNullSafe(F.col("of")))
            .groupBy("source").applyInPandas(_plan, "source string, size long, target double, source_size long, passes long, extra long"))
    plan = stored(plan, "mix-plan")
    same = F.col("_source").eqNullSafe(F.col("source")) & (F.col("_size") == F.col("size"))
    last = (ranked(sized.select("_source", "_size", "_order"), ["_source", "_size"], [F.col("_order")], "_rank")
            .join(bounded_broadcast(plan.where("extra > 0")), same).where("_rank < extra")
            .groupBy(F.col("_source").alias("of"), F.col("_size").alias("long")).agg(F.max("_order").alias("last")))
    return plan.join(last, F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("long")), "left").drop("of", "long")


def _with_copies(sized: DataFrame, choices: DataFrame) -> DataFrame:
    """Adds struct _mix (target, source_size, copies): no text is shuffled while the choices fit a broadcast."""
    choices = bounded_broadcast(choices.select(F.struct(*choices.columns).alias("_mix")))
    same = F.col("_source").eqNullSafe(F.col("_mix.source")) & (F.col("_size") == F.col("_mix.size"))
    once_more = F.coalesce(F.col("_order") <= F.col("_mix.last"), F.lit(False)).cast("long")
    copies = F.when(F.col("_size") == 0, F.lit(0)).otherwise(F.col("_mix.passes") + once_more)
    return sized.join(choices, same).withColumn("_mix", F.struct("_mix.target", "_mix.source_size", copies.alias("copies")))


def mix_report(documents: DataFrame, seed: int = 17) -> DataFrame:
    """doc_id, size, source_size, target, taken (words that the mix takes, repeats counted).

    Size is the number of words ``[^\\x20\\x09-\\x0D]+``.  Null and empty texts have size 0 and are
    never taken.  Rows repeated with the same id and text share one place in the seeded order and are
    taken together.  One row per source reaches Spark's driver; one row per length of a source
    reaches the task that plans it.
    """
    sized = stored(_sized(documents.select("doc_id", "text", F.col("source").alias("_source")), seed).drop("text"), "mix-sizes")
    mixed = _with_copies(sized, stored(_choices(sized), "mix-choices"))
    return mixed.select("doc_id", F.col("_size").alias("size"), "_mix.source_size", "_mix.target",
                        (F.col("_size") * F.col("_mix.copies")).alias("taken"))


def mixed_documents(documents: DataFrame, seed: int = 17) -> DataFrame:
    """The rows of the mix: each document as often as it is taken, with its own columns."""
    row = documents.select(F.struct(*documents.columns).alias("_row"), "doc_id", "text", F.col("source").alias("_source"))
    sized = _sized(row, seed)
    choices = stored(_choices(stored(sized.select("_source", "_size", "_order"), "mix-sizes")), "mix-choices")
    mixed = _with_copies(sized, choices).where("_mix.copies > 0")
    return mixed.select("_row", F.explode(F.sequence(F.lit(1), F.col("_mix.copies")))).select("_row.*")
