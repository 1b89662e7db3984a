"""Finds licence notices by diagonal voting.

Every three-word window of every document is joined to the same windows of the
notice texts.  Hits of one notice that lie on one diagonal (place in the document
minus place in the notice) vote together; neighbouring diagonals are merged, so a
notice with a word added or left out still counts as one span.  A span
is accepted when it holds enough of the notice and has the same telling words in the same order: those,
such as NonCommercial or a version number, by which the notices of different licences differ.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from faregauge.llm.stages import stored
from faregauge.llm.textops import ALPHANUMERIC, LOWER, slices, span_hashes, spans, window_hashes

# Phrases that are reported wherever their words stand consecutively, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
# Opening words of common licence notices, by SPDX-style label.
NOTICES = {
    "apache-2.0": ["Licensed under the Apache License, Version 2.0"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"],
    "cc-by-4.0": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-nc-4.0": ["Licensed under CC BY-NC 4.0",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "cc-by-sa-4.0": ["Licensed under CC BY-SA 4.0",
                     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "gpl-3.0": ["licensed under the GNU General Public License, version 3",
                "it under the terms of the GNU General Public License as published by the Free Software Foundation, "
                "either version 3 of the License"],
    "mit": ["Released under the MIT License", "Licensed under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "mpl-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
}
# Words that tell licences apart; different spellings of one term share a number.
TERMS = [["noncommercial", "commercial", "nc"], ["sharealike", "alike", "sa"],
         ["noderivatives", "noderivs", "derivatives", "derivative", "derivs", "nd"], ["lesser", "library", "lgpl"], ["affero", "agpl"]]
VERSIONS = 100  # numbers below this are parts of versions, also after a v
WINDOW = 3
LEAST_SHARE = 0.75  # of a notice's windows
DRIFT = 3  # words by which merged diagonals may differ


def _word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words ``[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+`` of lower-cased text, and their number per row."""
    data = LOWER[data]
    starts, ends = spans(ALPHANUMERIC[data], offsets)
    return span_hashes(data, starts, ends), np.diff(np.searchsorted(starts, offsets))


def _words_of(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    return _word_hashes(data, np.array([0, len(data)]))[0]


def _windows_of(text: str, width: int) -> np.ndarray:
    return window_hashes(_words_of(text), width)


@lru_cache(maxsize=1)
def _telling_words() -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the telling words, and their numbers."""
    numbers = {f"{v}{n}": n for n in range(VERSIONS) for v in ("", "v")}
    numbers |= {word: VERSIONS + k for k, words in enumerate(TERMS) for word in words}
    hashes = _words_of(" ".join(numbers))
    order = np.argsort(hashes)
    return hashes[order], np.array(list(numbers.values()))[order]


def _telling(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and numbers of the telling words."""
    known, numbers = _telling_words()
    found = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    at = np.flatnonzero(known[found] == hashes)
    return at, numbers[found[at]]


_SCAN = StructType([StructField(c, LongType()) for c in ("n_words", "n_base", "first_word", "last_word")]
                   + [StructField("base_labels", ArrayType(StringType())), StructField("windows", ArrayType(LongType())),
                      StructField("telling", ArrayType(LongType()))])


@arrow_udf(_SCAN)
def scan(texts: pa.Array) -> pa.Array:
    """Word and phrase counts, the hash of every window after a leading 0 that stands for the document itself, and telling words.

    A telling word is its place (from 1, like the windows) times 256 plus its number.
    """
    phrases = [(label, len(p.split()), _windows_of(p, len(p.split()))[0]) for p, label in PHRASES.items()]
    n_words, n_base = np.zeros(len(texts), dtype=np.int64), np.zeros(len(texts), dtype=np.int64)
    first_word, last_word = np.full(len(texts), np.iinfo(np.int64).max), np.full(len(texts), -1)
    labels: list[set[str]] = [set() for _ in range(len(texts))]
    values, sizes, telling, n_telling = [], [], [np.zeros(0, dtype=np.int64)], [[0]]
    for low, high, data, offsets in slices(texts):
        hashes, counts = _word_hashes(data, offsets)
        n_words[low:high] = counts
        rows = np.repeat(np.arange(high - low), counts)
        begin = np.cumsum(counts) - counts
        for label, width, wanted in phrases:
            at = np.flatnonzero(window_hashes(hashes, width) == wanted)
            at = at[rows[at] == rows[at + width - 1]]
            np.add.at(n_base, low + rows[at], 1)
            np.minimum.at(first_word, low + rows[at], at - begin[rows[at]])
            np.maximum.at(last_word, low + rows[at], at - begin[rows[at]])
            for row in np.unique(rows[at]):
                labels[low + row].add(label)
        at, numbers = _telling(hashes)
        telling.append((at - begin[rows[at]] + 1) * 256 + numbers)
        n_telling.append(np.bincount(rows[at], minlength=high - low))
        windows = window_hashes(hashes, WINDOW)
        whole = np.flatnonzero(rows[: len(windows)] == rows[WINDOW - 1 :]) if len(windows) else np.zeros(0, dtype=np.int64)
        size = np.maximum(counts - WINDOW + 1, 0) + 1
        out = np.zeros(int(size.sum()), dtype=np.uint64)
        is_window = np.ones(len(out), dtype=bool)
        is_window[np.cumsum(size) - size] = False
        out[is_window] = windows[whole]
        values.append(out.view(np.int64))
        sizes.append(size)
    ends = np.concatenate(([0], np.cumsum(np.concatenate(sizes)))) if sizes else np.zeros(1, dtype=np.int64)
    flat = np.concatenate(values) if values else np.zeros(0, dtype=np.int64)
    none = n_base == 0
    return pa.StructArray.from_arrays(
        [pa.array(n_words), pa.array(n_base), pa.array(first_word, mask=none), pa.array(last_word, mask=none),
         pa.array([sorted(x) for x in labels], pa.list_(pa.string())),
         pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(flat)),
         pa.ListArray.from_arrays(pa.array(np.concatenate(n_telling).cumsum().astype(np.int32)), pa.array(np.concatenate(telling)))], fields=list(_arrow_fields()))


def _arrow_fields():
    for name in ("n_words", "n_base", "first_word", "last_word"):
        yield pa.field(name, pa.int64())
    yield pa.field("base_labels", pa.list_(pa.string()))
    yield pa.field("windows", pa.list_(pa.int64()))
    yield pa.field("telling", pa.list_(pa.int64()))


def notice_windows(spark: SparkSession, notices: dict[str, list[str]]) -> DataFrame:
    """window, label, notice, place, n_windows, wanted (telling words): a row for each window of each notice text."""
    rows = []
    for label, texts in notices.items():
        for k, text in enumerate(texts):
            windows = _windows_of(text, WINDOW).view(np.int64).tolist()
            wanted = _telling(_words_of(text))[1].tolist()
            rows += [(w, label, f"{label}/{k}", place, len(windows), wanted) for place, w in enumerate(windows)]
    return spark.createDataFrame(rows, "window long, label string, notice string, place long, n_windows long, wanted array<long>")


def license_report(documents: DataFrame, notices: dict[str, list[str]] | None = None) -> DataFrame:
    """One row per document with its words, phrases, labels and the best share of a notice found.

    Columns: doc_id, n_words, n_base (places of ``PHRASES``), first_word, last_word (null without such
    a place), base_labels, labels (comma-joined, empty without any), score.  Null and empty texts have no words.  Repeated
    rows are reported each.  Only the notice texts, which don't grow with the data, are broadcast.
    """
    known = F.broadcast(notice_windows(documents.sparkSession, notices or NOTICES))
    scanned = documents.select("doc_id", F.monotonically_increasing_id().alias("row"), scan("text").alias("s"))
    counts = ["n_words", "n_base", "first_word", "last_word", "base_labels"]
    windows = scanned.select("doc_id", "row", *[f"s.{c}" for c in counts], "s.telling", F.posexplode("s.windows").alias("at", "window"))
    hits = stored(windows.join(known, "window", "left").where("at = 0 or notice is not null")
                  .withColumn("telling", F.when(F.col("at") == 0, F.col("telling"))), "licence-hits")

    votes = (hits.where("notice is not null").withColumn("diagonal", F.col("at") - F.col("place"))
             .groupBy("row", "label", "notice", "n_windows", "wanted", "diagonal")
             .agg(F.count("*").alias("votes"), F.min("at").alias("first"), F.max("at").alias("last")))
    order = Window.partitionBy("row", "notice").orderBy("first", "diagonal")
    apart = ((F.abs(F.col("diagonal") - F.lag("diagonal").over(order)) > DRIFT)
             | (F.col("first") - F.lag("last").over(order) > WINDOW + DRIFT))
    merged = votes.withColumn("new", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("span", F.sum("new").over(order))
    # A span reaches from where the notice would begin by its first diagonal to where it would end by its last one.
    voted = (merged.groupBy("row", "label", "notice", "n_windows", "wanted", "span")
             .agg(F.sum("votes").alias("votes"), F.min_by("diagonal", "first").alias("begin"),
                  (F.max_by("diagonal", "last") + F.col("n_windows") + WINDOW - 1).alias("end"))
             .withColumn("share", F.least(F.lit(1.0), F.col("votes") / F.col("n_windows"))).where(F.col("share") >= LEAST_SHARE))
    inside = F.filter("telling", lambda t: (F.shiftright(t, 8) >= F.col("begin")) & (F.shiftright(t, 8) < F.col("end")))
    found = (voted.join(hits.where("at = 0").select("row", "telling"), "row")
             .where(F.transform(inside, lambda t: t % 256) == F.col("wanted"))
             .groupBy("row").agg(F.collect_set("label").alias("found"), F.max("share").alias("share")))
    labels = F.array_sort(F.array_union("base_labels", F.coalesce("found", F.array().cast("array<string>"))))
    score = F.when(F.col("n_base") > 0, F.lit(1.0)).otherwise(F.coalesce("share", F.lit(0.0)))
    return hits.where("at = 0").join(found, "row", "left").select(
        "doc_id", *counts[:4], F.array_join("base_labels", ",").alias("base_labels"), F.array_join(labels, ",").alias("labels"),
        score.alias("score"))
