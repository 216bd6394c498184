"""Find licence notices by diagonal voting, with DataFrame functions only.

Every pair of neighbouring words of a text is joined to the same pair in the
notice templates. A match votes for its diagonal, the word at which the notice
would start. A diagonal that got every vote holds the notice word for word;
neighbouring diagonals, split by a word more or less, are merged. The merged
span is verified: enough of the notice's pairs must be there, and the words that
name the licence must stand together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
"""Phrases that count at every place where they stand word for word."""

NOTICES = [
    ("mit", "mit license", "released under the mit license"),
    ("mit", "mit license", "licensed under the mit license"),
    ("mit", "obtaining a copy", """
        permission is hereby granted free of charge to any person obtaining a copy of this software"""),
    ("mit", "obtaining a copy", """
        permission is hereby granted free of charge to any person obtaining a copy of this software and associated
        documentation files the software to deal in the software without restriction including without limitation
        the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to
        permit persons to whom the software is furnished to do so subject to the following conditions the above
        copyright notice and this permission notice shall be included in all copies or substantial portions of the
        software"""),
    ("isc", "permission to use", """
        permission to use copy modify and or distribute this software for any purpose with or without fee is hereby
        granted provided that the above copyright notice and this permission notice appear in all copies"""),
    ("apache", "apache license", "licensed under the apache license version 2 0"),
    ("apache", "apache license", """
        licensed under the apache license version 2 0 the license you may not use this file except in compliance with
        the license you may obtain a copy of the license at http www apache org licenses license 2 0 unless required
        by applicable law or agreed to in writing software distributed under the license is distributed on an as is
        basis without warranties or conditions of any kind either express or implied see the license for the specific
        language governing permissions and limitations under the license"""),
    ("bsd", "source and binary forms", """
        redistribution and use in source and binary forms with or without modification are permitted"""),
    ("bsd", "source and binary forms", """
        redistribution and use in source and binary forms with or without modification are permitted provided that the
        following conditions are met redistributions of source code must retain the above copyright notice this list
        of conditions and the following disclaimer redistributions in binary form must reproduce the above copyright
        notice this list of conditions and the following disclaimer in the documentation and or other materials
        provided with the distribution"""),
    ("gpl", "gnu general public license", "this work is licensed under the gnu general public license version 3"),
    ("gpl", "gnu general public license", """
        this program is free software you can redistribute it and or modify it under the terms of the gnu general
        public license as published by the free software foundation either version 3 of the license or at your option
        any later version this program is distributed in the hope that it will be useful but without any warranty
        without even the implied warranty of merchantability or fitness for a particular purpose see the gnu general
        public license for more details"""),
    ("lgpl", "lesser general public license", "licensed under the gnu lesser general public license version 3"),
    ("agpl", "affero general public license", "licensed under the gnu affero general public license version 3"),
    ("mpl", "mozilla public license", "subject to the terms of the mozilla public license version 2 0"),
    ("mpl", "mozilla public license", """
        this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl was not
        distributed with this file you can obtain one at http mozilla org mpl 2 0"""),
    ("epl", "eclipse public license", "licensed under the eclipse public license version 2 0"),
    ("epl", "eclipse public license", "subject to the terms of the eclipse public license version 2 0"),
    ("epl", "eclipse public license", """
        this program and the accompanying materials are made available under the terms of the eclipse public license
        2 0 which is available at https www eclipse org legal epl 2 0"""),
    ("cc-by", "creative commons attribution license", """
        this work is licensed under a creative commons attribution license"""),
    ("cc-by", "creative commons attribution 4 0", """
        this work is licensed under a creative commons attribution 4 0 international license"""),
    ("cc0", "creative commons zero", "this work is licensed under a creative commons zero license"),
    ("public-domain", "unencumbered software", "this is free and unencumbered software released into the public domain"),
    ("public-domain", "unencumbered software", """
        this is free and unencumbered software released into the public domain anyone is free to copy modify publish
        use compile sell or distribute this software either in source code form or as a compiled binary for any
        purpose commercial or non commercial and by any means"""),
]
"""Label, naming words and text of the notices. A text may differ in some words, but not in those that name its licence."""

LEAST_SHARE = 0.7
"""Part of a notice's word pairs that must be there."""
WIDEST_SHIFT = 2
"""Diagonals up to this many words apart belong to one notice."""


def _word_count(text: Column) -> Column:
    """Number of runs of ASCII letters and digits and of characters beyond ASCII."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")), F.lit(0)).cast("long")


def _word_pairs(docs: DataFrame, text: str) -> DataFrame:
    """``(_doc, pos, pair)``: the hash of each two neighbouring words, ASCII letters lower-cased."""
    lower = F.translate(F.coalesce(F.col(text), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    split = docs.select("_doc", F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+").alias("_words"))
    # A text that begins with a separator has an empty first piece.
    hashed = split.select(
        "_doc",
        F.when(F.get("_words", F.lit(0)) == "", 1).otherwise(0).alias("_empty"),
        F.zip_with("_words", F.slice("_words", 2, 2**30), lambda a, b: F.xxhash64(a, b)).alias("_pairs"),
    )
    # The outer generator keeps Spark from hashing everything a second time to filter empty arrays.
    return hashed.select("_doc", "_empty", F.posexplode_outer("_pairs").alias("pos", "pair")).select(
        "_doc", (F.col("pos") - F.col("_empty")).alias("pos"), "pair"
    )


def templates(docs: DataFrame) -> DataFrame:
    """One row per word pair of every phrase and notice; the pairs ``name_from`` to ``name_to`` name the licence."""
    texts = [(label, phrase, phrase, True) for phrase, label in PHRASES.items()]
    texts += [(label, name, " ".join(notice.split()), False) for label, name, notice in NOTICES]
    listed = [
        F.struct(
            F.lit(i).alias("template"), F.lit(label).alias("label"), F.lit(exact).alias("exact"),
            F.split(F.lit(notice), " ").alias("words"),
            F.lit(len(notice[: notice.index(name)].split())).alias("name_from"),
            F.lit(len(notice[: notice.index(name)].split()) + len(name.split()) - 2).alias("name_to"),
        )
        for i, (label, name, notice, exact) in enumerate(texts)
    ]
    rows = docs.sparkSession.range(1).select(F.inline(F.array(*listed)))
    return rows.withColumn("at", F.explode(F.sequence(F.lit(0), F.size("words") - 2))).select(
        "template", "label", "exact", "name_from", "name_to", "at",
        (F.size("words") - 1).alias("pairs"),
        F.xxhash64(F.get("words", F.col("at")), F.get("words", F.col("at") + 1)).alias("pair"),
    )


def notices(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every verified notice: ``_doc``, label, exact, start word, ``share`` of its word pairs.

    ``docs`` has a column ``_doc`` that tells texts apart. Two rows with the
    same ``_doc`` and text count as one. A phrase needs all its pairs on one
    diagonal. A notice needs the pairs that name its licence on one diagonal,
    and enough of all its pairs on that one and its neighbours.
    """
    template = ["template", "label", "exact", "pairs", "name_from", "name_to"]
    votes = (
        _word_pairs(docs, text)
        .join(F.broadcast(templates(docs)), "pair")  # a fixed list
        .groupBy("_doc", *template, (F.col("pos") - F.col("at")).alias("diagonal"))
        .agg(F.collect_set("at").alias("seen"))
        .where(~F.col("exact") | (F.size("seen") == F.col("pairs")))
    )
    near = Window.partitionBy("_doc", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(near) > WIDEST_SHIFT), F.lit(True))
    share = F.size(F.array_distinct(F.flatten(F.collect_list("seen")))) / F.col("pairs")
    naming = F.size(F.filter("seen", lambda at: at.between(F.col("name_from"), F.col("name_to"))))
    return (
        votes.withColumn("apart", apart.cast("int"))
        .withColumn("named", naming > F.col("name_to") - F.col("name_from"))
        .withColumn("span", F.sum("apart").over(near))
        .groupBy("_doc", *template, "span")
        .agg(F.min("diagonal").alias("start"), share.alias("share"), F.bool_or("named").alias("named"))
        .where((F.col("share") >= LEAST_SHARE) & F.col("named"))
        .select("_doc", "label", "exact", "start", "share")
    )


def _joined(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.collect_set(labels)), ",")


def scan(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row per document: its word count, places of the fixed phrases, labels and score.

    ``docs`` has ``doc_id`` and the text column; others are ignored. A null text
    counts as empty. ``score`` is the largest share of a notice found, 0 without
    any. Rows with the same id and text each get the same result.
    """
    keyed = docs.select("doc_id", text).withColumn("_doc", F.struct("doc_id", F.xxhash64(text).alias("hash")))
    found = F.col("exact")
    by_doc = (
        notices(keyed, text)
        .groupBy(F.col("_doc").alias("_of"))
        .agg(
            F.count_if(found).alias("n_base"),
            F.min(F.when(found, F.col("start"))).cast("long").alias("first_word"),
            F.max(F.when(found, F.col("start"))).cast("long").alias("last_word"),
            _joined(F.when(found, F.col("label"))).alias("base_labels"),
            _joined(F.col("label")).alias("labels"),
            F.max("share").alias("score"),
        )
    )
    return (
        keyed.select("doc_id", "_doc", _word_count(F.col(text)).alias("n_words"))
        .join(by_doc, F.col("_doc").eqNullSafe(F.col("_of")), "left")
        .drop("_doc", "_of")
        .fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})
    )
