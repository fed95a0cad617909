"""License scans: short phrases in their exact place, and license notices that a text holds nearly whole.

Notices are found by an exact set-similarity join. Texts are cut into
overlapping blocks; a block holds a notice if it has at least ``CONTAINED`` of
the notice's distinct words. Words are ordered by how few texts hold them. Of
the words that a notice can do without, plus one, some word must be in the
block, so only the rarest need to be looked up; the number of words and the
place of the first shared one rule out most of what is left.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.sources.readers import read_folder_table

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Phrases that name a license wherever they stand, by its label.
PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]

# Opening sentences of common license notices, by label.
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("apache-2", "Licensed under the Apache License; you may not use this file except in compliance with the License"),
    ("gpl", "This work is licensed under the GNU General Public License, version"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("creative-commons", "This work is licensed under a Creative Commons Attribution International License"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
]

CONTAINED = 0.8
BLOCK_WORDS = 64  # a block starts every half of it, so any notice of up to 32 words lies in one


def plain(text: str | Column) -> Column:
    """The lower-cased words of a text with one space between them."""
    # The Kelvin sign is no ASCII letter, but its lower case is.
    lowered = F.lower(F.replace(text, F.lit("\u212a"), F.lit("\u00e5")))
    return F.trim(F.regexp_replace(lowered, GAP, " "))


def words(text: str | Column) -> Column:
    """Lower-cased words of a text as an array."""
    return F.split(plain(text), " ")


def spaces(text: Column) -> Column:
    """Number of spaces in a text."""
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def with_phrases(docs: DataFrame, phrases: list[tuple[str, str]]) -> DataFrame:
    """Add ``n_words``, ``n_base``, ``first_word``, ``last_word`` and ``base_labels``, an array, from the column ``text``.

    The text is cut at each phrase; the words before and after are then
    counted by the space in front of each.
    """
    kept = [name for name in docs.columns if name != "text"]
    lines = docs.select(*kept, F.concat(F.lit(" "), plain("text"), F.lit(" ")).alias("line"))
    cuts = [F.when(F.contains("line", F.lit(f" {phrase} ")), F.split("line", f" {phrase}(?= )")).alias(f"__cut{i}") for i, (_, phrase) in enumerate(phrases)]
    n_words = F.when(F.col("line") == "  ", 0).otherwise(spaces(F.col("line")) - 1)
    cut = lines.select(*kept, n_words.cast("long").alias("n_words"), *cuts)
    counts, firsts, lasts, labels = [], [], [], []
    for i, (label, phrase) in enumerate(phrases):
        pieces = F.col(f"__cut{i}")
        counts.append(F.coalesce(F.array_size(pieces) - 1, F.lit(0)))
        firsts.append(spaces(pieces[0]))
        lasts.append(F.col("n_words") - (spaces(F.element_at(pieces, -1)) - 1) - len(phrase.split()))
        labels.append(F.when(pieces.isNotNull(), F.lit(label)))
    return cut.select(
        *kept, "n_words", sum(counts, F.lit(0)).cast("long").alias("n_base"),
        F.array_min(F.array(*firsts)).cast("long").alias("first_word"), F.array_max(F.array(*lasts)).alias("last_word"),
        F.array_compact(F.array(*labels)).alias("base_labels"),
    )


def shared_words(vocabulary: list[str]) -> Column:
    """The vocabulary's words that are in the column ``words``, in the vocabulary's order."""
    return F.array_intersect(F.array(*map(F.lit, vocabulary)), "words")


def notice_words(notice: str) -> set[str]:
    """Distinct words of a notice."""
    return set(re.findall(f"{WORD}+", notice.lower()))


def rarest_first(docs: DataFrame, notices: list[tuple[str, str]]) -> list[str]:
    """All words of the notices, those held by the fewest of all texts first."""
    vocabulary = sorted(set().union(*(notice_words(notice) for _, notice in notices)))
    held = docs.select(words("text").alias("words")).select(F.explode(shared_words(vocabulary)).alias("word"))
    texts = dict(held.groupBy("word").count().collect())
    return sorted(vocabulary, key=lambda word: (texts.get(word, 0), word))


def notices_held(docs: DataFrame, notices: list[tuple[str, str]], share: float = CONTAINED) -> DataFrame:
    """``(key, label, held)`` for each block of ``docs (key, text)`` and notice that it holds, with the share of words found."""
    order = rarest_first(docs, notices)
    index = []
    for label, notice in notices:
        found = [word for word in order if word in notice_words(notice)]
        need = math.ceil(share * len(found) - 1e-9)
        index += [(word, place, label, need, found) for place, word in enumerate(found[: len(found) - need + 1])]
    rows = [
        F.struct(F.lit(word).alias("word"), F.lit(place).alias("place"), F.lit(label).alias("label"), F.lit(need).alias("need"), F.array(*map(F.lit, found)).alias("notice"))
        for word, place, label, need, found in index
    ]
    lookup = docs.sparkSession.range(1).select(F.inline(F.array(*rows)))
    step = BLOCK_WORDS // 2
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - step), F.lit(step))
    split = docs.select("key", words("text").alias("words"))
    blocks = split.select("key", F.explode(F.transform(starts, lambda start: F.slice("words", start, BLOCK_WORDS))).alias("words"))
    blocks = blocks.where(F.size(shared_words(sorted({row[0] for row in index}))) > 0).select("key", shared_words(order).alias("words"))
    pairs = blocks.select("key", "words", F.posexplode("words").alias("at", "word")).join(lookup, "word")
    long_enough = F.size("words") >= F.col("need")
    enough_left = F.least(F.size("words") - F.col("at"), F.size("notice") - F.col("place")) >= F.col("need")
    shared = F.size(F.array_intersect("notice", "words"))
    return pairs.where(long_enough & enough_left).where(shared >= F.col("need")).select("key", "label", (shared / F.size("notice")).alias("held"))


def scan(docs: DataFrame, phrases: list[tuple[str, str]] = PHRASES, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """Licenses named in each whole text of ``docs (doc_id, text)``; a null text is empty.

    Every row gives one row, repeated ones too; an empty table gives none.
    Other columns are ignored. ``phrases`` and ``notices`` are pairs of a label
    and plain words; a notice has at most half of ``BLOCK_WORDS``.

    Returns ``doc_id``, ``n_words``; ``n_base``, ``first_word`` and
    ``last_word``: how often phrases stand in the text, and the smallest and
    largest number of the word they begin at, from 0; ``base_labels`` of the
    phrases and ``labels`` of phrases and notices, sorted and joined by commas;
    ``score``: 1 for a phrase, else the greatest share of a notice's words, 0 without any.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("key", F.struct("doc_id", F.xxhash64("text").alias("text")))
    held = notices_held(texts.select("key", "text"), notices)
    held = held.groupBy("key").agg(F.collect_set("label").alias("more"), F.max("held").alias("held"))
    found = with_phrases(texts, phrases).join(held, "key", "left")
    none = F.array().cast("array<string>")
    labels = F.array_union("base_labels", F.coalesce("more", none))
    return found.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join(F.array_sort(F.array_distinct("base_labels")), ",").alias("base_labels"),
        F.array_join(F.array_sort(labels), ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("held", F.lit(0.0))).alias("score"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses named in every document."""
    return scan(read_folder_table(spark, data_dir, "documents"))
