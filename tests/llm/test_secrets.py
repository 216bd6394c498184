"""Secret spans, against the patterns applied one by one. All credentials are made up."""

import random
import re
import string

import numpy as np
import pytest
from pyspark.sql import functions as F

from playlog.llm import secrets
from tests.llm.rows import documents, odd_documents, prose

ASSIGN = re.compile(
    r"""(?P<key>[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|"""
    r"""[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?(?P<value>[A-Za-z0-9+/_.=-]+)"""
)


def base_spans(text):
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m["value"]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(("assign", "access", "hex")[k], s, e) for s, k, e in sorted(found)]


def token(chance, n, letters=string.ascii_letters + string.digits):
    return "".join(chance.choice(letters) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    chance = random.Random(2)
    out = []
    for i in range(60):
        key = chance.choice(["password", "PassWd", "secret", "TOKEN", "api_key", "ApiKey", "pass"])
        glue = chance.choice(["=", ": ", '": "', " = '", "  :", ":\n"])
        lines = [
            f"{key}{glue}{token(chance, chance.choice([3, 5, 6, 30]))}",
            "é🎉 AKIA" + token(chance, chance.choice([10, 16, 20]), string.ascii_uppercase + string.digits),
            token(chance, chance.choice([20, 24, 40]), "0123456789abcdef"),
            f"secret=token=abcdef{i} average_number_of_requests_per_minute",
        ]
        out.append(prose(i, 30) + "\n" + "\n".join(chance.sample(lines, chance.randrange(5))))
    return out


def test_pattern_spans_stay_whatever_the_models_add(spark, texts):
    docs = documents(spark, texts)
    ratios = secrets.train(secrets.labelled_samples(docs))
    rows = docs.select("doc_id", secrets.secret_spans(F.col("text"), ratios).alias("found")).collect()
    for r in rows:
        assert [tuple(s) for s in r["found"] if s["kind"] != "random"] == base_spans(texts[r["doc_id"]])


def test_models_tell_random_strings_from_identifiers(spark):
    chance = random.Random(8)
    parts = "get set user name value count index total request file path load store cache table player".split()
    names = ["_".join(chance.choices(parts, k=5)) for _ in range(5_300)]
    keys = [token(chance, 32) for _ in range(5_300)]
    rows = [(v, False) for v in names[300:]] + [(v, True) for v in keys[300:]]
    ratios = secrets.train(spark.createDataFrame(rows, "value string, random boolean"))
    assert np.mean([secrets.log_ratio(ratios, v) >= secrets.MIN_RATIO for v in keys[:300]]) > 0.95
    assert np.mean([secrets.log_ratio(ratios, v) >= secrets.MIN_RATIO for v in names[:300]]) < 0.02
    text = f"call {names[0]} with {keys[0]} now"
    (row,) = documents(spark, [text]).select(secrets.secret_spans(F.col("text"), ratios).alias("found")).collect()
    start = text.index(keys[0])
    assert [tuple(s) for s in row["found"]] == [("random", start, start + 32)]


def test_odd_rows(spark):
    docs = odd_documents(spark)
    none = secrets.train(secrets.labelled_samples(docs.limit(0)))
    assert not none.any()
    rows = docs.select("doc_id", secrets.secret_spans(F.col("text"), none).alias("spans")).collect()
    assert len(rows) == docs.count()
    assert all(r["spans"] == [] for r in rows)
