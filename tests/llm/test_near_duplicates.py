"""SimHash groups and connected components, against plain Python."""

import random
import re

import xxhash

from playlog.llm import components, simhash
from tests.llm.rows import documents, odd_documents, prose


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(nodes, linked):
    """Component of each node by repeated spreading of the smallest name."""
    name = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(name[a], name[b])
            changed |= name[a] != low or name[b] != low
            name[a] = name[b] = low
    return name


def test_fingerprints_and_groups(spark):
    texts = [prose(i % 12, 300) for i in range(40)]
    texts = [t if i < 12 else t.replace(" ", "  ", i) + " x" * (i % 3) for i, t in enumerate(texts)]
    texts += [None, "", "One Two", "one two", "ÉTÉ hiver", "a\x0bb\x1fc d e f"]
    rows = simhash.near_duplicates(documents(spark, texts)).collect()
    prints = {i: fingerprint(t) for i, t in enumerate(texts)}
    assert {r["doc_id"]: r["print"] % 2**64 for r in rows} == prints
    linked = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    assert {r["doc_id"]: r["component_id"] for r in rows} == smallest_reachable(prints, linked)


def test_links_are_all_pairs_within_three_bits(spark):
    chance = random.Random(4)
    prints = set()
    for _ in range(60):
        start = chance.getrandbits(64)
        prints |= {start, *(start ^ sum(1 << b for b in chance.sample(range(64), n)) for n in (1, 1, 2, 3, 3, 4, 5))}
    prints |= {0, 7, 15, 2**64 - 1, 2**64 - 2}
    listed = sorted(prints)
    rows = [(i, p - 2**64 if p >= 2**63 else p) for i, p in enumerate(listed)]
    frame = spark.createDataFrame(rows, "node long, print long")
    for most in range(4):
        found = {tuple(sorted(r)) for r in simhash.links(frame, most).collect()}
        want = {
            (i, j) for i, a in enumerate(listed) for j, b in enumerate(listed) if i < j and (a ^ b).bit_count() <= most
        }
        assert found == want


def test_components_of_chains_and_stars(spark):
    chance = random.Random(1)
    order = chance.sample(range(300), 300)
    pairs = [(order[i], order[i + 1]) for i in range(299) if i % 37]
    pairs += [(1000, i) for i in range(1001, 1100)] + [(5, 5), (None, 3), (2000, 2001), (2001, 2000)]
    found = components.components(spark.createDataFrame(pairs, "a long, b long")).collect()
    real = [(a, b) for a, b in pairs if a is not None and a != b]
    want = smallest_reachable({n for pair in real for n in pair}, real)
    assert sorted(map(tuple, found)) == sorted(want.items())


def test_odd_rows(spark):
    docs = odd_documents(spark)
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    by_id = {r["doc_id"]: r["component_id"] for r in rows}
    assert by_id[0] == by_id[1] == by_id[2] == 0
    assert by_id[7] == by_id[8] == by_id[None] == 7
    assert simhash.near_duplicates(docs.limit(0)).collect() == []
