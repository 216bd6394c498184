"""Personal data, against the patterns applied one by one. All names and numbers are made up."""

import random
import re

from pyspark.sql import functions as F

from playlog.llm import personal_data
from tests.llm.rows import documents, odd_documents, prose

BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def counts(kind, match):
    digits = re.sub("[^0-9]", "", match)
    return {
        "email": True,
        "ip": all(int(p) <= 255 for p in match.split(".")) if kind == "ip" else None,
        "card": 12 <= len(digits) <= 19 and luhn(digits),
        "phone": 9 <= len(digits) <= 15,
    }[kind]


def base_spans(text):
    found = []
    for rank, (kind, pattern) in enumerate(BASE.items()):
        found += [(m.start(), rank, m.end()) for m in re.finditer(pattern, text) if counts(kind, m[0])]
    return [f"{list(BASE)[r]}:{s}:{e}" for s, r, e in sorted(found)]


def card(chance):
    digits = "4" + "".join(chance.choice("0123456789") for _ in range(14))
    return next(digits + d for d in "0123456789" if luhn(digits + d))


def spans(docs):
    found = personal_data.find(docs)
    rows = found.select("doc_id", personal_data.listed(F.col("base")).alias("b"), personal_data.listed(F.col("spans")).alias("s"))
    return {r["doc_id"]: (r["b"].split(",") if r["b"] else [], r["s"].split(",") if r["s"] else []) for r in rows.collect()}


def test_pattern_spans_stay_whatever_the_classifier_adds(spark):
    chance = random.Random(9)
    signs = ["a", "b.c", "@", ".", "..", "-", " ", "+", "(", ")", "1", "25", "255", "999", "0001", "é🎉", "\n", "_", "x@y.z"]
    texts = ["".join(chance.choices(signs, k=chance.randrange(5, 80))) for _ in range(400)]
    texts += [f"{prose(i, 5)} {card(chance)}-{i}.1.2.3 +{card(chance)[:11]} a{i}@b-c.d@e.f" for i in range(50)]
    for i, (base, every) in spans(documents(spark, texts)).items():
        assert base == base_spans(texts[i]), texts[i]
        assert [s for s in every if s.split(":")[0] in BASE] == base


def test_votes_find_what_the_patterns_miss_and_leave_the_rest(spark):
    chance = random.Random(3)
    found, clean = [], []
    for i in range(40):
        found.append((f"{prose(i, 9)} +1 (212) 555-{1000 + i} ", card(chance), " " + prose(i, 4)))
        clean.append(f"{prose(i, 9)} on 2024-05-{10 + i % 20} page {200 + i} of New York Times. General Public License {i}.{i}")
    found += [(f"{prose(i, 5)}, signed ", f"{name} Tessel", " today") for i, name in enumerate(["Maria", "Peter", "Anna"] * 8)]
    result = spans(documents(spark, ["".join(t) for t in found] + clean))
    for i, (before, value, _) in enumerate(found):
        places = [tuple(map(int, s.split(":")[1:])) for s in result[i][1]]
        assert (len(before), len(before) + len(value)) in places
    assert not any(result[len(found) + i][1] for i in range(len(clean)))


def test_votes_tell_how_reliable_labelers_are():
    # The first labeler is right nine times in ten, the second no better than chance.
    votes = {(1, 1): 450, (1, -1): 450, (-1, 1): 450, (-1, -1): 450}
    votes = {(*v, t): n for v, n in votes.items() for t in (v[0],)}
    chances = personal_data.reliabilities(votes)
    assert chances[1, -1, 1] > 0.9 and chances[-1, 1, -1] < 0.1


def test_long_runs_and_odd_rows(spark):
    long = documents(spark, ["a" * 300_000, "1" * 300_000, "1." * 20_000, ".a" * 100_000 + "@b" + ".c" * 100_000, "+" * 100_000])
    assert [len(base) for _, (base, _) in sorted(spans(long).items())] == [0, 0, 5_000, 1, 0]
    docs = odd_documents(spark)
    rows = personal_data.find(docs, keep=("doc_id", "found", "start")).collect()
    assert len(rows) == docs.count() and not any(r["spans"] for r in rows)
    assert personal_data.find(docs.limit(0)).count() == 0
