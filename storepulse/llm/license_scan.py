"""Licence notices in texts, found by votes for where a template lies.

Every sequence of two words in a text is joined to the places where the templates
hold it. A match votes for the offset between the two: a copied notice collects its
votes on one offset, its diagonal, whatever stands around it. Inserted or missing words
move the rest of a notice to a neighbouring diagonal, so neighbours are put together
before the places they cover are compared with the template.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from storepulse.llm.text import add_columns, column_bytes, hashed_words, mix, quoted

# Words are runs of ASCII letters and digits and of all signs beyond ASCII.
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True

# Short names count wherever they stand.
PHRASES = [
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
]

# Names of further licences and the notices that licences ask to be copied, as published by their authors.
NOTICES = [
    ("agpl", "gnu affero general public license"),
    ("lgpl", "gnu lesser general public license"),
    ("mpl", "mozilla public license"),
    ("bsd", "bsd license"),
    ("cc-by-nc", "cc by nc"),
    ("cc-by-nd", "cc by nd"),
    ("cc-by-sa", "cc by sa"),
    ("cc-by", "creative commons attribution"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
            "License as published by the Free Software Foundation"),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
               "http://www.apache.org/licenses/LICENSE-2.0"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the "
            "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
            "following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
]

# Rows of the template table that every task may get whole.
MOST_BROADCAST = 100_000


def word_pairs(column: pa.Array) -> list[pa.Array]:
    """Each row's number of words and the hash of every two neighbouring ones."""
    data, bounds = column_bytes(column)
    words, rows, _, _ = hashed_words(data, bounds, WORD_BYTES)
    counts = np.bincount(rows, minlength=len(column))
    sizes = np.maximum(counts - 1, 0)
    first = np.flatnonzero(rows[:-1] == rows[1:])
    pairs = mix(words[first] * np.uint64(3) + words[first + 1])
    ends = np.cumsum([0, *sizes]).astype(np.int32)
    return [pa.array(counts, pa.int64()), pa.ListArray.from_arrays(pa.array(ends), pa.array(pairs.view(np.int64)))]


def template_places(spark, templates: list[tuple[str, str]]) -> DataFrame:
    """Where each word pair stands in the templates: template, label, size, place, pair."""
    sizes, pairs = word_pairs(pa.array([text for _, text in templates], pa.string()))
    if min(sizes.to_pylist(), default=2) < 2:
        raise ValueError("A template needs two words or more")
    rows = [(i, templates[i][0], size, place, pair) for i, size in enumerate(sizes.to_pylist()) for place, pair in enumerate(pairs[i].as_py())]
    table = spark.createDataFrame(rows, "template int, label string, size int, place int, pair long")
    return F.broadcast(table) if len(rows) <= MOST_BROADCAST else table


def find_notices(docs: DataFrame, templates: list[tuple[str, str]], percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Places where texts hold a template: doc_id, template, label, first_word, n_words, score.

    ``templates`` are labelled texts of two words or more; ``template`` is their place in the
    list. ``score`` is the share of word pairs that text and template have in common there;
    places below ``percent`` are left out. A template under ten words has no neighbouring
    diagonals, so that each of its places counts, and a phrase of up to five words must be there
    word for word. A-Z are read in lower case. Null and empty texts hold nothing; rows with
    one id count as one document.
    """
    places = template_places(docs.sparkSession, templates)
    source = docs.select(F.col(quoted(doc_id)).alias("doc_id"), F.col(quoted(text)).alias("text"))
    pairs = add_columns(source, "text", "n_words long, pairs array<long>", word_pairs, ["doc_id"])
    votes = pairs.select("doc_id", F.posexplode("pairs").alias("at", "pair")).join(places, "pair")
    # A diagonal has no more different places than its template.
    lines = (votes.groupBy("doc_id", "template", "label", "size", (F.col("at") - F.col("place")).alias("diagonal"))
             .agg(F.collect_set("place").alias("places")))
    # Chance matches of single pairs would tie distant diagonals together.
    lines = lines.where(F.size("places") * 8 >= F.col("size") - 1)
    drift = F.floor(F.col("size") / 10)
    row = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    begins = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(row) > drift, F.lit(True))
    groups = lines.withColumn("begins", begins.cast("int")).withColumn("run", F.sum("begins").over(row))
    found = groups.groupBy("doc_id", "template", "label", "size", "run").agg(
        F.array_distinct(F.flatten(F.collect_list("places"))).alias("covered"),
        F.min(F.col("diagonal") + F.array_min("places")).alias("first_word"),
        (F.max(F.col("diagonal") + F.array_max("places")) + 2).alias("end"))
    length = F.col("end") - F.col("first_word")
    score = F.size("covered") / (F.greatest(length, "size") - 1)
    return found.select("doc_id", "template", "label", "first_word", length.alias("n_words"), score.alias("score")).where(F.col("score") * 100 >= percent)


def scan_licenses(docs: DataFrame, phrases: list[tuple[str, str]] = PHRASES, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """Licences that each document names or states.

    Returns doc_id, n_words, n_phrases, first_word and last_word (number of places where
    ``phrases`` stand, and where the first and last of them begin), phrase_labels and labels
    (those of phrases, and of phrases and ``notices``, distinct, sorted and joined by commas) and
    score, the highest agreement with a template. Documents without any have no places, empty
    labels and score 0.
    """
    found = find_notices(docs, phrases + notices)
    phrase = F.col("template") < len(phrases)
    labels = lambda label: F.array_join(F.array_sort(F.collect_set(label)), ",")
    per_doc = found.groupBy("doc_id").agg(
        F.count(F.when(phrase, 1)).alias("n_phrases"),
        F.min(F.when(phrase, F.col("first_word"))).cast("long").alias("first_word"),
        F.max(F.when(phrase, F.col("first_word"))).cast("long").alias("last_word"),
        labels(F.when(phrase, F.col("label"))).alias("phrase_labels"), labels("label").alias("labels"), F.max("score").alias("score"))
    counted = add_columns(docs.select("doc_id", "text"), "text", "n_words long", lambda column: word_pairs(column)[:1], ["doc_id"])
    return counted.join(per_doc, "doc_id", "left").fillna({"n_phrases": 0, "phrase_labels": "", "labels": "", "score": 0.0})
