"""License notices in documents, found by votes of word windows, in Spark expressions only.

All windows of a few words of every document are joined with those of the
notices looked for.  A window found at word ``p`` of a document and word ``t`` of
a notice votes for the diagonal ``p - t``: where the notice stands, all its
windows vote for the same one.  A word added or left out moves the rest to a
neighbouring diagonal, so neighbours merge into one span, which counts if it
holds enough of the notice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillsight.llm.line_rules import let

# Short phrases that name a license wherever they stand, with its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Opening or defining words of well-known notices, with the label of the license.
NOTICES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
    "software and associated documentation files (the \"Software\"), to deal in the Software "
    "without restriction, including without limitation the rights to use, copy, modify, merge, "
    "publish, distribute, sublicense, and/or sell copies of the Software": "mit",
    "you may not use this file except in compliance with the License. You may obtain a copy of "
    "the License at http://www.apache.org/licenses/LICENSE-2.0": "apache",
    "you can redistribute it and/or modify it under the terms of the GNU General Public License "
    "as published by the Free Software Foundation": "gpl",
    "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
    "License as published by the Free Software Foundation": "lgpl",
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met": "bsd",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
    "without fee is hereby granted": "isc",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
    "This is free and unencumbered software released into the public domain": "unlicense",
    "licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
    "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License":
        "cc-by-sa",
    "Licensed under CC BY-SA": "cc-by-sa",
    "Licensed under CC BY-NC": "cc-by-nc",
    "Licensed under CC BY-ND": "cc-by-nd",
    "All rights reserved": "reserved",
}

# Words of a window; texts of fewer words are looked for by pairs of words.
WINDOW_WORDS = 4
PAIR_WORDS = 2
# Words that may be added or left out at one place of a notice.
MAX_SHIFT = 3
# Part of a notice's windows that must be there, and how far it may be drawn out.
MIN_SHARE = 0.6
MAX_STRETCH = 1.5
# Windows of all texts looked for, up to which they are sent to every task (about 10 MB).
BROADCAST_WINDOWS = 100_000

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def plain_words(text: Column) -> Column:
    """Words of letters and digits in lower case; all but ASCII signs belong to words."""
    return F.array_remove(F.split(F.lower(text), SEPARATORS), "")


def _windows(words: Column) -> Column:
    """For every word the text of the window that it starts, shorter at the end."""
    return F.transform(words, lambda word, i: F.concat_ws(
        " ", word, *(F.get(words, i + k) for k in range(1, WINDOW_WORDS))))


def _window_hash() -> Column:
    return F.xxhash64("width", "window")


def _sought(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """One row per window of the texts looked for."""
    texts = [(text, label, True) for text, label in phrases.items()]
    texts += [(text, label, False) for text, label in notices.items()]
    rows = F.array(*(F.struct(F.lit(i).alias("sought"), F.lit(text).alias("text"),
                              F.lit(label).alias("label"), F.lit(phrase).alias("phrase"))
                     for i, (text, label, phrase) in enumerate(texts)))
    # A text of n words has n - width + 1 windows of that width.
    words = spark.range(1).select(F.inline(rows)).withColumn("words", plain_words(F.col("text")))
    sized = words.withColumn("n_sought", F.size("words")).withColumn(
        "width", F.when(F.col("n_sought") >= WINDOW_WORDS, WINDOW_WORDS).otherwise(PAIR_WORDS))
    windows = (sized.select("*", F.posexplode(_windows(F.col("words"))).alias("at", "window"))
               .withColumn("n_windows", F.col("n_sought") - F.col("width") + 1)
               .where("at < n_windows")
               .withColumn("window", F.expr("substring_index(window, ' ', width)")))
    windows = windows.select(_window_hash().alias("hash"), F.col("width").alias("_width"),
                             F.col("window").alias("_window"), "sought", "label", "phrase", "at",
                             "n_sought", "n_windows")
    total = sum(len(text.split()) for text, *_ in texts)
    return F.broadcast(windows) if total <= BROADCAST_WINDOWS else windows


def scan_licenses(documents: DataFrame, phrases: dict[str, str] | None = None,
                  notices: dict[str, str] | None = None) -> DataFrame:
    """License labels of every document, and where they come from.

    Returns ``doc_id``, ``n_words``; ``n_base``, ``first_word`` and ``last_word``:
    how often the ``phrases`` occur, and the first word of the first and the last
    of them (counted from 0); ``base_labels``, the labels of the phrases found;
    ``labels``, those of the notices too, both distinct, sorted and joined by
    commas; ``score``, the largest part of any text looked for that was found at
    one place, from 0 to 1; ``spans``, an array of label, first word, word after
    the last, and share for everything that counted.  A phrase counts only if all
    of it stands there, a notice if at least ``MIN_SHARE`` of its windows do.
    Texts looked for need two words at least.

    Null and empty texts have no words and no labels, and rows without a
    ``doc_id`` are scanned too.  Rows that repeat both ``doc_id`` and text give
    one row.  Other columns are ignored.
    """
    spark = documents.sparkSession
    sought = _sought(spark, PHRASES if phrases is None else phrases,
                     NOTICES if notices is None else notices)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    # A generator keeps the words from being computed for every column anew.
    found = let(plain_words(text), lambda words: F.struct(
        F.size(words).cast("bigint").alias("n_words"), _windows(words).alias("windows")))
    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                            F.xxhash64(text).alias("text_hash"), F.inline(F.array(found)))
    document = ["doc_id", "text_hash", "n_words"]
    widths = (WINDOW_WORDS, PAIR_WORDS)
    windows = rows.select(*document, F.posexplode_outer("windows").alias("place", "window")).select(
        *document, "place", F.inline(F.array(*(F.struct(
            F.lit(width).alias("width"),
            (F.col("window") if width == WINDOW_WORDS
             else F.substring_index("window", " ", width)).alias("window")) for width in widths))))
    hits = windows.withColumn("_hash", _window_hash()).join(
        sought, (F.col("_hash") == F.col("hash")) & (F.col("width") == F.col("_width"))
        & (F.col("window") == F.col("_window")), "left")
    # The first window stays in any case, so that every document has a row.
    hits = hits.where(F.col("sought").isNotNull() | (F.coalesce("place", F.lit(0)) == 0)).select(
        *document, "sought", "label", "phrase", "at", "n_sought", "n_windows", "width",
        (F.col("place") - F.col("at")).alias("diagonal"))

    text_keys = [*document, "sought", "label", "phrase", "n_sought", "n_windows"]
    diagonals = (hits.repartition("doc_id", "text_hash").groupBy(*text_keys, "diagonal")
                 .agg(F.collect_set("at").alias("votes"), F.max("width").alias("width")))
    in_order = Window.partitionBy(*text_keys).orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(in_order) > F.when(
        F.col("phrase"), 0).otherwise(MAX_SHIFT)
    spans = (diagonals.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int"))
             .withColumn("span", F.sum("apart").over(in_order))
             .groupBy(*text_keys, "span").agg(
                 (F.size(F.array_distinct(F.flatten(F.collect_list("votes"))))
                  / F.col("n_windows")).alias("share"),
                 F.min(F.col("diagonal") + F.array_min("votes")).alias("start"),
                 F.max(F.col("diagonal") + F.array_max("votes") + F.col("width")).alias("end")))
    counts = F.when(F.col("phrase"), F.col("share") == 1).otherwise(
        (F.col("share") >= MIN_SHARE)
        & (F.col("end") - F.col("start") <= MAX_STRETCH * F.col("n_sought")))
    base = F.col("phrase") & counts

    def labels(condition: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(F.when(condition, F.col("label")))), ",")

    span = F.struct("label", F.col("start").cast("bigint").alias("start"),
                    F.col("end").cast("bigint").alias("end"), "share")
    return spans.groupBy(*document).agg(
        F.count(F.when(base, 1)).alias("n_base"),
        F.min(F.when(base, F.col("start"))).cast("bigint").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("bigint").alias("last_word"),
        labels(base).alias("base_labels"), labels(counts).alias("labels"),
        F.coalesce(F.max("share"), F.lit(0.0)).alias("score"),
        F.array_sort(F.collect_list(F.when(counts, span))).alias("spans")).drop("text_hash")
