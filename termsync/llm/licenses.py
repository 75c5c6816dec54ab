"""Find license names and license texts in documents, even edited ones.

Each template (a license's name or its notice) is a row of words. Every pair of neighbouring
words of every document is hashed and joined to the places where templates have that pair. A
hit votes for a diagonal: the word at which the template would begin. A name stands where all
its pairs vote for one diagonal. Inside a longer notice, inserted or lost words move the votes
to neighbouring diagonals, so these are merged, and the notice counts as found if enough of
its different pairs stand there. A phrase of it, however often repeated, is not the notice.

NULL and empty texts have no words and no labels; repeated documents get equal results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termsync.llm.benchmark_overlap import word_grams
from termsync.llm.text import alnum_words, document_key, whole

SHIFT = 10  # words that edits may add to a notice or take from it

# Names of licenses: label, words.
NAMES = [
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
]

# Standard notices of licenses: label, text.
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
            "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
            "and/or sell copies of the Software"),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the "
               "License at http://www.apache.org/licenses/LICENSE-2.0. Unless required by applicable law or agreed "
               "to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT "
               "WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation, either version 3 of the License, "
            "or (at your option) any later version."),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met: Redistributions of source code must retain the above copyright "
            "notice, this list of conditions and the following disclaimer."),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
            "MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("cc-by", "This work is licensed under the Creative Commons Attribution 4.0 International License. To view a copy "
              "of this license, visit http://creativecommons.org/licenses/by/4.0/"),
]


def license_templates(spark: SparkSession, names=NAMES, notices=NOTICES) -> DataFrame:
    """template (number), label, is_name, words (at least two)."""
    rows = [F.struct(F.lit(i).alias("template"), F.lit(label).alias("label"), F.lit(i < len(names)).alias("is_name"),
                     F.lit(text).alias("text")) for i, (label, text) in enumerate([*names, *notices])]
    return spark.range(1).select(F.inline(F.array(*rows))).select(
        "template", "label", "is_name", alnum_words(F.col("text")).alias("words"))


def diagonal_votes(documents: DataFrame, templates: DataFrame) -> DataFrame:
    """document, template, label, is_name, pairs (of the template), diagonal, places (with a vote for it).

    The templates are broadcast: they are the caller's list of license texts, not data.
    """
    places = templates.select("template", "label", "is_name", (F.size("words") - 1).alias("pairs"), F.posexplode(
        F.transform(F.sequence(F.lit(1), F.size("words") - 1), lambda i: F.slice("words", i, 2))).alias("place", "pair"))
    places = places.withColumn("gram", F.xxhash64("pair"))
    hits = (word_grams(documents, 2).join(F.broadcast(places), "gram")
            .filter(F.slice("words", F.col("at") + 1, F.lit(2)) == F.col("pair"))
            .select("document", "template", "label", "is_name", "pairs", "place",
                    (F.col("at") - F.col("place")).alias("diagonal")))
    return (hits.groupBy("document", "template", "label", "is_name", "pairs", "diagonal")
            .agg(F.collect_set("place").alias("places")))


def found_places(votes: DataFrame, min_share: float = 0.6, min_votes: int = 3) -> DataFrame:
    """document, label, is_name, at, share: names that stand whole, and notices found in good part.

    Diagonals of a notice up to ``SHIFT`` words apart are merged, which keeps its pairs nearly in order.
    At least ``min_share`` of them must stand there, and each counts once however often it is repeated.
    Diagonals with fewer than ``min_votes`` votes are chance and don't count.
    """
    close = Window.partitionBy("document", "template").orderBy("diagonal").rangeBetween(0, SHIFT)
    found = F.size(F.array_distinct(F.flatten(F.collect_list("places").over(close))))
    share = F.when(F.col("is_name"), 1.0).otherwise(found / F.col("pairs"))
    return (votes.filter(F.size("places") >= F.when(F.col("is_name"), F.col("pairs")).otherwise(min_votes))
            .withColumn("share", share).filter(F.col("share") >= min_share)
            .select("document", "label", "is_name", F.col("diagonal").alias("at"), "share"))


def scan_licenses(documents: DataFrame, templates: DataFrame, min_share: float = 0.6) -> DataFrame:
    """One row per document: doc_id, n_words, the places of names, and all labels.

    ``n_base``, ``first_word`` and ``last_word`` describe the places of names (words from 0);
    ``base_labels`` are the names' labels, ``labels`` those of names and notices; ``score`` is 1
    for a document with a name, else the share found of its most complete notice, else 0.
    """
    found = found_places(diagonal_votes(documents, templates), min_share)
    name_label, name_at = (F.when(F.col("is_name"), F.col(c)) for c in ("label", "at"))
    found = found.groupBy("document").agg(
        F.count(name_at).alias("n_base"), F.min(name_at).cast("long").alias("first_word"),
        F.max(name_at).cast("long").alias("last_word"),
        F.concat_ws(",", F.array_sort(F.collect_set(name_label))).alias("base_labels"),
        F.concat_ws(",", F.array_sort(F.collect_set("label"))).alias("labels"), F.max("share").alias("score"))
    counted = documents.select("doc_id", document_key().alias("document"),
                               F.size(alnum_words(whole("text"))).cast("long").alias("n_words"))
    return counted.join(found, "document", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
