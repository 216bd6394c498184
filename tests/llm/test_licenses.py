"""Licence notices, against a search of the word list."""

import re

from playlog.llm import licenses
from tests.llm.rows import documents, odd_documents, prose


def places(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [
        (i, label)
        for phrase, label in licenses.PHRASES.items()
        for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    return len(words), sorted(found)


def test_phrases_count_at_every_place(spark):
    texts = [
        "(CC-BY) and cc by cc, by cc_by. CC\nBY",
        "All rights reserved all rights reserved",
        "all rights all rights reserved general public public license general-public/license",
        "GNU General Public License v3, ccby, cc b y, é cc by é",
        prose(1, 200) + " Cc By " + prose(2, 50),
        "cc by",
        "...cc by",
        "nothing here",
        "by",
    ]
    for r in licenses.scan(documents(spark, texts)).collect():
        n, found = places(texts[r["doc_id"]])
        starts = [i for i, _ in found]
        assert (r["n_words"], r["n_base"]) == (n, len(found))
        assert (r["first_word"], r["last_word"]) == ((min(starts), max(starts)) if starts else (None, None))
        assert r["base_labels"] == ",".join(sorted({label for _, label in found}))
        assert set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(","))


def test_changed_notices_are_found_too(spark):
    notice = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    texts = [
        notice,
        notice.replace("any person", "any natural person"),
        notice.replace("hereby ", ""),
        "Permission is hereby granted to any dog",
        "Released under the MIT License.",
    ]
    labels = {r["doc_id"]: (r["labels"], r["score"]) for r in licenses.scan(documents(spark, texts)).collect()}
    assert {i for i, (found, _) in labels.items() if found == "mit"} == {0, 1, 2, 4}
    assert labels[0][1] == 1.0
    assert licenses.LEAST_SHARE <= labels[1][1] < 1.0
    assert labels[3] == ("", 0.0)


def test_the_words_that_name_a_license_decide(spark):
    labels = {
        "Licensed under the GNU General Public License version 2.0": "gpl",
        "Licensed under the Eclipse Public License, Version 2.0": "epl",
        "subject to the terms of the Eclipse Public License version 2 0": "epl",
        "This work is licensed under a Creative Commons Zero license": "cc0",
        "This work is licensed under a Creative Commons Attribution license": "cc-by",
        "Licensed under the Apache License, Version 2.0": "apache",
        "Licensed under the Example Company License, Version 2.0": "",
        "This work is licensed under the GNU General Public Licence of my dog, version 3": "",
    }
    rows = licenses.scan(documents(spark, list(labels))).orderBy("doc_id").collect()
    assert [r["labels"] for r in rows] == list(labels.values())


def test_full_notices_are_found_in_full(spark):
    texts = [prose(i, 30) + " " + notice + " " + prose(i, 30) for i, (_, _, notice) in enumerate(licenses.NOTICES)]
    rows = licenses.scan(documents(spark, texts)).orderBy("doc_id").collect()
    for r, (label, _, _) in zip(rows, licenses.NOTICES, strict=True):
        assert label in r["labels"].split(",")
        assert r["score"] == 1.0


def test_odd_rows(spark):
    docs = odd_documents(spark)
    rows = licenses.scan(docs).collect()
    assert len(rows) == docs.count()
    counts = {r["doc_id"]: r["n_words"] for r in rows}
    assert (counts[0], counts[1], counts[3], counts[10]) == (0, 0, 1, 60_000)
    assert licenses.scan(docs.limit(0)).collect() == []


def test_rows_without_an_id_and_copies_keep_their_notices(spark):
    docs = documents(spark, ["cc by", "cc by"]).selectExpr("nullif(doc_id, 1) doc_id", "text")
    docs = docs.unionByName(docs)
    assert [r["n_base"] for r in licenses.scan(docs).collect()] == [1] * 4
