"""Finding software-license names and notices in documents by diagonal voting.

Every pair of neighbouring words of a document is joined to the places where
the pair stands in a license template. A match votes for a diagonal, the
offset between document and template. A copied notice puts its votes on one
diagonal, or on neighbouring ones where words were added or dropped; chance
matches scatter. Neighbouring diagonals are merged into spans, and a span
counts if it holds enough of its template: all of it for a license name; for a
notice half, and word for word the part that tells its license from others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velograph.llm.frames import NOT_WORD, documents, folded, split_words

# Names that must stand in the text word for word: (label, phrase).
LICENSE_NAMES = [
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
]
# Opening sentences of license notices, found even where some words differ: (label, text, the part that must not differ).
LICENSE_NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files to deal in the software without restriction", "copy of this software"),
    ("apache", "licensed under the apache license version 2 0 you may not use this file except in compliance "
               "with the license", "apache license"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu "
            "general public license as published by the free software foundation", "gnu general public license"),
    ("gpl", "this work is licensed under the gnu general public license version 3", "gnu general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided "
            "that the following conditions are met", "source and binary forms"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is "
            "hereby granted", "with or without fee"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("cc", "licensed under cc by", "cc by"),
    ("cc", "licensed under a creative commons", "creative commons"),
]
# A span may skip this many words, and shift this many, between merged diagonals.
MAX_GAP = 8
MIN_NOTICE_SHARE = 0.5


def template_pairs(spark: SparkSession, names=None, notices=None) -> DataFrame:
    """Hashed word pairs of all templates with their positions, and one marker row.

    The marker pair ('', '') matches nothing in a text; each document brings one
    so that documents without any license word stay in the result. Pairs of
    two short words, such as "of the", match everywhere, so they count only on
    a diagonal that also has a ``telling`` pair. ``own`` pairs are those of the
    part that must not differ.
    """
    rows = [(0, "", False, 0, 0, 0, True, False, "", "")]
    labelled = [(label, text, text, True) for label, text in names or LICENSE_NAMES]
    labelled += [(*notice, False) for notice in notices or LICENSE_NOTICES]
    for template, (label, text, part, is_name) in enumerate(labelled, start=1):
        words, n_own = text.split(), len(part.split()) - 1
        at = f" {text} ".index(f" {part} ")
        first = len(text[:at].split())
        for i, (a, b) in enumerate(zip(words, words[1:])):
            own = first <= i < first + n_own
            rows.append((template, label, is_name, len(words) - 1, n_own, i, own or max(len(a), len(b)) > 3, own, a, b))
    schema = (
        "template int, label string, is_name boolean, template_pairs int, own_pairs int, template_pos int, "
        "telling boolean, own boolean, a string, b string"
    )
    return spark.createDataFrame(rows, schema).withColumn("pair", F.xxhash64("a", "b")).drop("a", "b")


def _spans(docs: DataFrame, templates: DataFrame) -> DataFrame:
    """Merged spans per document and template, and each document's marker span (template 0)."""
    words = docs.select(
        F.monotonically_increasing_id().alias("row_key"),
        "doc_id",
        split_words(folded(F.col("text")), NOT_WORD).alias("words"),
    )
    pairs = F.zip_with("words", F.slice("words", F.lit(2), F.size("words")), lambda a, b: F.xxhash64(a, b))
    marker = F.array(F.xxhash64(F.lit(""), F.lit("")))
    found = (
        words.select("row_key", "doc_id", F.size("words").cast("long").alias("n_words"), F.concat(marker, pairs).alias("pairs"))
        # The outer form keeps the planner from adding a filter that would build the array twice; it is never empty.
        .select("row_key", "doc_id", "n_words", F.posexplode_outer("pairs").alias("pos", "pair"))
        .join(F.broadcast(templates), "pair")
        .withColumn("pos", F.col("pos").cast("long") - 1)
    )
    document = ["row_key", "doc_id", "n_words"]
    template = ["template", "label", "is_name", "template_pairs", "own_pairs"]
    diagonals = found.groupBy(*document, *template, (F.col("pos") - F.col("template_pos")).alias("diagonal")).agg(
        F.count_if("telling").alias("votes"),
        (F.count_if("own") == F.col("own_pairs")).alias("holds_own"),
        F.collect_list("template_pos").alias("matched"),
        F.min("pos").alias("first"),
        F.max("pos").alias("last"),
    ).where("votes > 0")
    in_order = Window.partitionBy("row_key", "template").orderBy("first", "diagonal")
    apart = (
        F.col("is_name")
        | F.lag("last").over(in_order).isNull()
        | (F.col("first") - F.lag("last").over(in_order) > MAX_GAP)
        | (F.abs(F.col("diagonal") - F.lag("diagonal").over(in_order)) > MAX_GAP)
    )
    return (
        diagonals.withColumn("apart", apart.cast("int"))
        .withColumn("span", F.sum("apart").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*document, *template, "span")
        .agg(
            F.min("first").alias("start"),
            (F.max("last") + 2).alias("end"),
            F.max("holds_own").alias("holds_own"),
            F.size(F.array_distinct(F.flatten(F.collect_list("matched")))).alias("n_matched"),
        )
        .withColumn("share", F.col("n_matched") / F.greatest(F.col("template_pairs"), F.lit(1)))
        .withColumn("verified", (F.col("template") > 0) & F.col("holds_own") & (F.col("is_name") | (F.col("share") >= MIN_NOTICE_SHARE)))
    )


def license_spans(docs: DataFrame, templates: DataFrame | None = None) -> DataFrame:
    """Where licenses are named or quoted: doc_id, label, is_name, start and end word (end excluded), share of the template.

    ``docs`` needs doc_id and text; null texts have no words.
    """
    spans = _spans(docs, templates if templates is not None else template_pairs(docs.sparkSession))
    return spans.where("verified").select("doc_id", "label", "is_name", "start", "end", "share")


def license_labels(docs: DataFrame, templates: DataFrame | None = None) -> DataFrame:
    """One row per document with the licenses it names (base) and those it names or quotes.

    Columns: doc_id, n_words, n_base (places that name a license), first_word
    and last_word (first words of the earliest and latest such place, counted
    from 0, null without one), base_labels, labels (sorted, comma-joined),
    score (largest share of a template found, 0 to 1) and n_notices. A null or
    empty text gives zeros and empty labels. Repeated rows are reported
    separately, and a null doc_id is kept.
    """
    spans = _spans(docs, templates if templates is not None else template_pairs(docs.sparkSession))
    named = F.col("verified") & F.col("is_name")
    joined = lambda label: F.array_join(F.array_sort(F.collect_set(label)), ",")
    return (
        spans.groupBy("row_key", "doc_id", "n_words")
        .agg(
            F.count_if(named).alias("n_base"),
            F.min(F.when(named, F.col("start"))).alias("first_word"),
            F.max(F.when(named, F.col("start"))).alias("last_word"),
            joined(F.when(named, F.col("label"))).alias("base_labels"),
            joined(F.when(F.col("verified"), F.col("label"))).alias("labels"),
            F.max(F.when(F.col("verified"), F.col("share")).otherwise(0.0)).alias("score"),
            F.count_if(F.col("verified") & ~F.col("is_name")).alias("n_notices"),
        )
        .drop("row_key")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels of every document."""
    return license_labels(documents(spark, data_dir))
