"""Quality rules whose thresholds follow each language and source.

Fixed cutoffs for, say, mean word length reject whole languages.  Here every
measure's distribution is kept as a mergeable quantile sketch per language and
source, a document is compared with the fences of its own group, and the
fences are joined back to the documents that they filter.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType, StructField, StructType

from faregauge.llm.stages import free_name, stored
from faregauge.llm.textops import (NON_SPACE, NOT_NEWLINE, byte_class, mix, per_row, repeats, slices, span_hashes,
                                   spans, window_hashes)
from faregauge.operators.joins import bounded_broadcast

SYMBOLS = byte_class(*[(ord(c), ord(c)) for c in "#*$%&|<>"])
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MIN_WORDS = 50
LANGUAGE_WEIGHT = 200  # a group's quartiles are averaged with its language's, which count as so many documents
# Measure: (least distance of a fence from the median, as a fixed value and as a share of the median).  It holds
# for groups without any spread, such as those where hardly a document has symbols.
MEASURES = {"symbol_rate": (0.1, 0.0), "word_length": (0.0, 0.05)}
REACH = 15.0  # fences lie this many times the distance between median and nearer quartile from the median


def _row_keys(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return mix(hashes + (rows.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))


def count_text(texts: pa.Array) -> np.ndarray:
    """One line of ``COUNTS`` for each text; null and empty texts have zeros."""
    out = np.zeros((len(texts), len(COUNTS)), dtype=np.int64)
    for first, end, data, offsets in slices(texts):
        n = end - first
        in_word = NON_SPACE[data]
        starts, ends = spans(in_word, offsets)
        words = np.diff(np.searchsorted(starts, offsets))
        rows = np.repeat(np.arange(n), words)
        line_starts, line_ends = spans(NOT_NEWLINE[data], offsets)
        seen = np.concatenate(([0], np.cumsum(in_word)))
        with_word = seen[line_ends] > seen[line_starts]
        line_starts, line_ends = line_starts[with_word], line_ends[with_word]
        line_rows = np.searchsorted(offsets, line_starts, side="right") - 1
        _, earlier = repeats(_row_keys(span_hashes(data, line_starts, line_ends), line_rows))
        windows = window_hashes(span_hashes(data, starts, ends), 3)
        whole = np.flatnonzero(rows[: len(windows)] == rows[2:]) if len(windows) else np.zeros(0, dtype=np.int64)
        again, _ = repeats(_row_keys(windows[whole], rows[whole]))
        covered = np.zeros(len(starts), dtype=bool)
        for k in range(3):
            covered[whole[again] + k] = True
        out[first:end] = np.stack([
            words,
            per_row(in_word & ((data & 0xC0) != 0x80), offsets),
            per_row(SYMBOLS[data], offsets),
            np.bincount(line_rows[earlier], minlength=n),
            np.bincount(rows[covered], minlength=n),
        ], axis=1)
    return out


@arrow_udf(StructType([StructField(c, LongType()) for c in COUNTS]))
def text_counts(texts: pa.Array) -> pa.Array:
    counts = count_text(texts)
    return pa.StructArray.from_arrays([pa.array(counts[:, k].copy()) for k in range(len(COUNTS))], names=COUNTS)


def base_failed(counts: str) -> Column:
    """Too short, or more than half of the words lie in repeated three-word windows."""
    n, repeat = F.col(f"{counts}.n_words"), F.col(f"{counts}.n_repeat_words")
    return (n < MIN_WORDS) | (100 * repeat > 50 * n)


def _measures(counts: str) -> dict[str, Column]:
    n = F.col(f"{counts}.n_words")
    return {"symbol_rate": F.try_divide(F.col(f"{counts}.n_symbols"), n), "word_length": F.try_divide(F.col(f"{counts}.word_chars"), n)}


def fences(counted: DataFrame, counts: str = "counts") -> DataFrame:
    """(lang, source, <measure>_low, <measure>_high) from documents that pass the base rules.

    The spread is the distance from the median to the nearer quartile, so that junk in one
    tail (up to a quarter of a group) doesn't widen the fences that should catch it.  The smaller a group,
    the more its language's quartiles count.
    Sketches are approximate: fences may move by about 2 % of ranks between runs.
    """
    good = counted.where(~base_failed(counts)).select("lang", "source", *[v.alias(k) for k, v in _measures(counts).items()])
    groups = good.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(m).alias(m) for m in MEASURES])
    languages = groups.groupBy(F.col("lang").alias("_lang")).agg(*[F.kll_merge_agg_double(m).alias(f"{m}_all") for m in MEASURES])
    both = groups.join(languages, F.col("lang").eqNullSafe(F.col("_lang")))
    quartiles = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    out = ["lang", "source"]
    for m, (least, share) in MEASURES.items():
        both = both.withColumns({f"{m}_q": F.kll_sketch_get_quantile_double(m, quartiles),
                                 f"{m}_all_q": F.kll_sketch_get_quantile_double(f"{m}_all", quartiles)})
        low, mid, high = ((F.col("n") * F.col(f"{m}_q")[k] + LANGUAGE_WEIGHT * F.col(f"{m}_all_q")[k]) / (F.col("n") + LANGUAGE_WEIGHT)
                          for k in range(3))
        reach = F.greatest(F.lit(least), share * mid, REACH * F.least(mid - low, high - mid))
        out += [(mid - reach).alias(f"{m}_low"), (mid + reach).alias(f"{m}_high")]
    return both.select(*out)


def judged(counted: DataFrame, limits: DataFrame, counts: str = "counts", kept: str = "kept") -> DataFrame:
    """Adds ``kept``: the base rules hold and every measure lies within its group's fences.

    ``limits`` has a row per language and source; it is broadcast after a check of its size.
    """
    names = {c: free_name(counted, f"_{c}") for c in limits.columns}
    limits = bounded_broadcast(limits.select(*[F.col(c).alias(n) for c, n in names.items()]))
    same = F.col("lang").eqNullSafe(F.col(names["lang"])) & F.col("source").eqNullSafe(F.col(names["source"]))
    passes = ~base_failed(counts)
    for m, value in _measures(counts).items():
        passes &= F.coalesce(value.between(F.col(names[f"{m}_low"]), F.col(names[f"{m}_high"])), F.lit(True))
    return counted.join(limits, same, "left").select(*counted.columns, passes.alias(kept))


def quality_report(documents: DataFrame) -> DataFrame:
    """Counts and verdict of every document: doc_id, ``COUNTS``, base_failed, kept.

    Words are ``[^\\x20\\x09-\\x0D]+``.  Null and empty texts have no words and fail the base
    rules; a null language or source is a group like any other; repeated rows are judged alike.
    """
    counted = stored(documents.select("doc_id", "lang", "source", text_counts("text").alias("counts")), "quality-counts")
    verdicts = judged(counted, stored(fences(counted), "quality-fences"))
    return verdicts.select("doc_id", *[f"counts.{c}" for c in COUNTS], base_failed("counts").alias("base_failed"), "kept")


def drop_low_quality(documents: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns."""
    counts, kept = free_name(documents, "_counts"), free_name(documents, "_kept")
    sizes = stored(documents.select("lang", "source", text_counts("text").alias("counts")), "quality-counts")
    counted = documents.withColumn(counts, text_counts("text"))
    return judged(counted, stored(fences(sizes), "quality-fences"), counts, kept).where(F.col(kept)).select(*documents.columns)
