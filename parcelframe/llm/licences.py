"""Licence notices in documents, on DataFrame operations alone.

Every pair of neighbouring words of a document is joined to the places where templates
have the same pair.  Pairs of one copied notice lie on one diagonal (word number in the
document less that in the template).  Hits are gathered per diagonal as a bit mask over
the template, neighbouring diagonals are merged, as a word more or less shifts the rest,
and a merged span counts if it holds enough of the template in about its length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelframe.functions.columns import quoted
from parcelframe.llm.web_rules import CAPITALS, SMALL

#: Phrases whose every word must stand in order, and their labels.
PHRASES = (("cc-by", "cc by"), ("gpl", "general public license"), ("reserved", "all rights reserved"))

#: Notices of which most words must stand, and their labels.
NOTICES = (
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files"),
    ("apache-2.0", "licensed under the apache license version 2 0"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("gpl-3.0", "licensed under the gnu general public license version 3"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided "
            "that the following conditions are met"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0"),
)
COVERAGE = 0.8  # share of a notice's word pairs
SHIFT = 1  # words by which neighbouring diagonals may differ

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def word_list(text):
    """Lower-case (A-Z only) words of a text: runs of letters, digits and non-ASCII signs."""
    lower = F.translate(F.coalesce(text, F.lit("")), CAPITALS, SMALL)
    return F.array_remove(F.split(lower, SEPARATORS, -1), "")


def pairs(words):
    """A hash of each word with the one after it."""
    shifted = F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0)))
    return F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), shifted, lambda a, b: F.xxhash64(a, b))


def template_table(spark: SparkSession, phrases, notices) -> DataFrame:
    """number, label, exact, size (word pairs), place and pair of every template."""
    rows = [(i, label, exact, len(text.split()) - 1, text) for i, (label, text, exact) in enumerate(
        [(*x, True) for x in phrases] + [(*x, False) for x in notices])]
    if any(not 1 <= size <= 63 for *_, size, _ in rows):
        raise ValueError("a template has 2 to 64 words")
    table = spark.createDataFrame(rows, "number int, label string, exact boolean, size int, text string")
    return table.select("number", "label", "exact", "size", F.posexplode(pairs(F.split("text", " "))).alias("place", "pair"))


def find_notices(documents: DataFrame, keep: list[str], text: str = "text", phrases=PHRASES, notices=NOTICES,
                 coverage: float = COVERAGE) -> DataFrame:
    """``document`` (the columns ``keep``) and ``found`` for every row.

    ``found`` has n_words; n_base, first_word, last_word and base_labels of the phrases;
    labels, of phrases and notices; and score, the largest share of a template found.  A
    null text is an empty one; rows that are equal in ``keep`` and text get equal results.
    """
    spark = documents.sparkSession
    kept = F.struct(*[quoted(c) for c in keep])
    rows = documents.select(kept.alias("document"), F.xxhash64(kept, quoted(text)).alias("row"),
                            word_list(quoted(text)).alias("words"))
    templates = F.broadcast(template_table(spark, phrases, notices))  # fixed lists, never from data
    hits = rows.select("row", F.posexplode(pairs(F.col("words"))).alias("at", "pair")).join(templates, "pair")
    diagonals = hits.groupBy("row", "number", "label", "exact", "size", (F.col("at") - F.col("place")).alias("diagonal")) \
        .agg(F.bit_or(F.expr("shiftleft(1L, place)")).alias("mask"),
             F.min("at").alias("first"), F.max("at").alias("last"))

    along = Window.partitionBy("row", "number").orderBy("diagonal")
    begins = F.coalesce((F.col("diagonal") - F.lag("diagonal").over(along) > SHIFT) | F.col("exact"), F.lit(True))
    spans = diagonals.withColumn("begins", begins.cast("int")).withColumn("span", F.sum("begins").over(along)) \
        .groupBy("row", "number", "label", "exact", "size", "span") \
        .agg(F.bit_count(F.bit_or("mask")).alias("found"), F.min("diagonal").alias("start"),
             (F.max("last") - F.min("first") + 1).alias("length"))
    share = F.col("found") / F.col("size")
    spans = spans.where(F.when(F.col("exact"), share == 1)
                        .otherwise((share >= coverage) & (F.col("length") <= 1.5 * F.col("size"))))
    base = F.col("exact")
    found = spans.groupBy("row").agg(
        F.count_if(base).alias("n_base"), F.min(F.when(base, F.col("start"))).alias("first_word"),
        F.max(F.when(base, F.col("start"))).alias("last_word"),
        F.collect_set(F.when(base, F.col("label"))).alias("base_labels"), F.collect_set("label").alias("labels"),
        F.max(share).alias("score"))
    joined = lambda c: F.coalesce(F.array_join(F.array_sort(c), ","), F.lit(""))
    return rows.select("document", "row", F.size("words").cast("long").alias("n_words")).join(found, "row", "left").select(
        "document", F.struct(
            "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
            F.col("first_word").cast("long").alias("first_word"), F.col("last_word").cast("long").alias("last_word"),
            joined("base_labels").alias("base_labels"), joined("labels").alias("labels"),
            F.coalesce("score", F.lit(0.0)).alias("score")).alias("found"))


def document_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    found = find_notices(spark.read.parquet(f"{source_dir}/documents.parquet"), ["doc_id"])
    return found.select("document.doc_id", "found.*")
