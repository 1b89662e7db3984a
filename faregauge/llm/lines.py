"""Removes passages that an earlier place already holds.

Passages are compared by their lower-cased words, so case, punctuation, spacing and the wrapping of lines
don't hide a repeat.  Two kinds count:

* whole neighbouring lines that have ``MIN_WORDS`` words together;
* any ``PASSAGE_WORDS`` consecutive words, wherever in their lines they begin and end.

Comparing the passage at every word of a corpus would take several times its size.  Equal passages
select the same ``GRAM_WORDS`` words, those with the smallest hash in them.  The passages that select one place
form a run, and runs are compared as a whole; single passages are compared only where different runs select
the same words.  Of equal passages the one with the smallest (doc_id, place) stays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from faregauge.llm.stages import free_name, stored
from faregauge.llm.substrings import smallest
from faregauge.llm.textops import ALPHANUMERIC, BASE, LOWER, NOT_NEWLINE, mix, sequence_hashes, slices, span_hashes, spans, window_hashes

MIN_WORDS = 20  # fewer words in whole lines repeat by chance in unrelated documents
PASSAGE_WORDS = 50
GRAM_WORDS = PASSAGE_WORDS // 2
CHOICES = PASSAGE_WORDS - GRAM_WORDS + 1  # places of the selected words in a passage

_PARTS = ["digest", "check", "start", "reach", "end"]  # reach: end of the first passage of a run
_PASSAGES = ArrayType(StructType([StructField(c, LongType()) for c in _PARTS]))


def _passages(sizes: list[np.ndarray], columns: list[list[np.ndarray]]) -> pa.ListArray:
    flat = [pa.array(np.concatenate([np.zeros(0, dtype=np.int64), *c])) for c in columns]
    ends = np.concatenate([[0], *sizes]).cumsum()
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.StructArray.from_arrays(flat, names=_PARTS))


@arrow_udf(_PASSAGES)
def line_digests(texts: pa.Array) -> pa.Array:
    """A 128-bit digest and the byte range of each line, and run of lines, with ``MIN_WORDS`` words.

    Runs with ``PASSAGE_WORDS`` words are left out, as the passages of that length cover them.
    """
    columns, sizes = [[] for _ in _PARTS], []
    for low, high, data, offsets in slices(texts):
        starts, ends = spans(NOT_NEWLINE[data], offsets)
        folded = LOWER[data]
        word_starts, word_ends = spans(ALPHANUMERIC[folded], offsets)
        first, last = np.searchsorted(word_starts, starts), np.searchsorted(word_starts, ends)
        worded = last > first
        starts, ends, first, last = starts[worded], ends[worded], first[worded], last[worded]
        rows = np.searchsorted(offsets, starts, side="right") - 1
        lines = np.arange(len(starts))
        least = np.searchsorted(last, first + MIN_WORDS)
        most = np.minimum(np.searchsorted(last, first + PASSAGE_WORDS), np.searchsorted(rows, rows, side="right"))
        runs = np.maximum(np.maximum(most - least, 0), least == lines)
        a = np.repeat(lines, runs)
        b = np.repeat(least - (np.cumsum(runs) - runs), runs) + np.arange(len(a))
        counts = last[b] - first[a]
        inner = np.arange(int(counts.sum())) + np.repeat(first[a] - (np.cumsum(counts) - counts), counts)
        hashes = span_hashes(folded, word_starts, word_ends)[inner]
        for out, value in zip(columns, (sequence_hashes(hashes, counts).view(np.int64),
                                        sequence_hashes(mix(~hashes), counts).view(np.int64),
                                        starts[a] - offsets[rows[a]], *[ends[b] - offsets[rows[a]]] * 2), strict=True):
            out.append(value)
        sizes.append(np.bincount(rows[a], minlength=high - low))
    return _passages(sizes, columns)


def _selected(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Of the passage at each word that has one: text, selected hash, digest, start, end, and whether a run begins."""
    folded = LOWER[data]
    starts, ends = spans(ALPHANUMERIC[folded], offsets)
    grams = window_hashes(span_hashes(folded, starts, ends), GRAM_WORDS)
    chosen = smallest(grams, CHOICES)
    rows = np.searchsorted(offsets, starts, side="right") - 1
    new = np.ones(len(chosen), dtype=bool)
    # The first place of the smallest hash changes with the hash, or when the passages have moved past it.
    new[1:] = (chosen[1:] != chosen[:-1]) | (grams[: len(chosen)] == chosen)[:-1] | (rows[: len(chosen)][1:] != rows[: len(chosen)][:-1])
    at = np.flatnonzero(rows[: len(chosen)] == rows[len(rows) - len(chosen) :])
    digests = mix(grams[at] * BASE + grams[at + GRAM_WORDS])
    return rows[at], chosen[at], digests, starts[at] - offsets[rows[at]], ends[at + PASSAGE_WORDS - 1] - offsets[rows[at]], new[at]


@arrow_udf(_PASSAGES)
def run_digests(texts: pa.Array) -> pa.Array:
    """Digest, selected hash and byte range of each run of passages."""
    columns, sizes = [[] for _ in _PARTS], []
    for low, high, data, offsets in slices(texts):
        rows, chosen, digests, starts, ends, new = _selected(data, offsets)
        first = np.flatnonzero(new)
        counts = np.diff(first, append=len(rows))
        for out, value in zip(columns, (sequence_hashes(digests, counts).view(np.int64), chosen[first].view(np.int64),
                                        starts[first], ends[first], ends[first + counts - 1]), strict=True):
            out.append(value)
        sizes.append(np.bincount(rows[first], minlength=high - low))
    return _passages(sizes, columns)


@arrow_udf(_PASSAGES)
def passage_digests(texts: pa.Array, wanted: pa.Array) -> pa.Array:
    """Digest, selected hash and byte range of each passage that selects one of the ``wanted`` hashes."""
    columns, sizes = [[] for _ in _PARTS], []
    for low, high, data, offsets in slices(texts):
        rows, chosen, digests, starts, ends, _ = _selected(data, offsets)
        kept = np.isin(chosen.view(np.int64), wanted.slice(low, high - low).flatten().to_numpy())
        for out, value in zip(columns, (digests.view(np.int64), chosen.view(np.int64), starts, ends, ends), strict=True):
            out.append(value[kept])
        sizes.append(np.bincount(rows[kept], minlength=high - low))
    return _passages(sizes, columns)


def _with_first(passages: DataFrame) -> DataFrame:
    """``passages`` that have an equal one or are ``mixed``, with the first place and whether they repeat it."""
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "start", "reach")
    first = (passages.groupBy("digest", "check").agg(F.min(place).alias("first"), F.max(place).alias("last"), F.first("mixed").alias("_mixed"))
             .where("_mixed or first != last").select("digest", "check", "first"))
    apart = ~F.col("doc_id").eqNullSafe(F.col("first.doc_id")) | (F.col("first.reach") <= F.col("start"))
    return passages.join(first, ["digest", "check"]).select("doc_id", "check", "start", "end", "first", "mixed", apart.alias("repeated"))


def _repeated(documents: DataFrame) -> DataFrame:
    """doc_id, start, end and first place of all repeated lines, runs and passages; they may overlap."""
    units = documents.select("doc_id", F.explode(line_digests("text")).alias("unit")).unionByName(
        documents.select("doc_id", F.explode(run_digests("text")).alias("unit")))
    units = stored(units.select("doc_id", "unit.*"), "passage-runs")
    several = units.groupBy("check").agg(F.count("*").alias("n"), (F.min("digest") != F.max("digest")).alias("mixed")).where("n > 1").drop("n")
    runs = stored(_with_first(stored(units.join(several, "check"), "shared-runs")), "compared-runs")
    wanted = runs.where("mixed and not repeated").groupBy(F.col("doc_id").alias("of")).agg(F.collect_set("check").alias("wanted"))
    found = documents.select("doc_id", "text").join(wanted, F.col("doc_id").eqNullSafe(F.col("of")))
    passages = found.select("doc_id", F.explode(passage_digests("text", "wanted")).alias("unit")).select("doc_id", "unit.*", F.lit(False).alias("mixed"))
    return runs.unionByName(_with_first(stored(passages, "passages"))).where("repeated").select("doc_id", "start", "end", "first")


def repeated_lines(documents: DataFrame) -> DataFrame:
    """A row for each removed range: doc_id, start, length (UTF-8 bytes), first_doc_id, first_start.

    Ranges of a document don't overlap; the last two columns tell where the passage that begins the range stands first.
    Null and empty texts have no passages.  A null id ranks after all others.  Of rows repeated with the
    same id, equal passages share one place and are removed only if an earlier place exists.  Inside a
    document, a passage doesn't repeat one that it overlaps.
    """
    repeated = _repeated(documents)
    order = Window.partitionBy("doc_id").orderBy("start", "end")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    ranges = (repeated.withColumn("new", F.coalesce(F.col("start") > before, F.lit(True)).cast("int"))
              .withColumn("range", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
              .groupBy("doc_id", "range").agg(F.min("start").alias("start"), F.max("end").alias("end"),
                                              F.min(F.struct("start", "first")).alias("begin")))
    return ranges.select("doc_id", "start", (F.col("end") - F.col("start")).alias("length"),
                         F.col("begin.first.doc_id").alias("first_doc_id"), F.col("begin.first.start").alias("first_start"))


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` with the repeated passages, and the blank or line break after each, cut from their texts."""
    cuts, of, rest = (free_name(documents, c) for c in ("_cuts", "_of", "_rest"))
    ranges = repeated_lines(documents).groupBy(F.col("doc_id").alias(of)).agg(
        F.array_sort(F.collect_list(F.struct("start", "length"))).alias(cuts))
    data = F.col("text").cast("binary")
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(b"").alias("kept"))

    def after(end):
        return end + F.substring(data, end.cast("int") + 1, 1).isin(F.lit(b"\n"), F.lit(b" ")).cast("long")

    walked = F.aggregate(cuts, start, lambda a, c: F.struct(
        after(c["start"] + c["length"]).alias("at"),
        F.concat(a["kept"], F.substring(data, a["at"].cast("int") + 1, (c["start"] - a["at"]).cast("int"))).alias("kept")))
    joined = documents.join(ranges, F.col("doc_id") == F.col(of), "left").withColumn(rest, walked)
    tail = F.substring(data, F.col(f"{rest}.at").cast("int") + 1, F.octet_length("text"))
    text = F.when(F.col(cuts).isNull(), F.col("text")).otherwise(F.concat(f"{rest}.kept", tail).cast("string"))
    return joined.withColumn("text", text).select(*documents.columns)
