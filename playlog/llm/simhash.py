"""Near-duplicate documents by 64-bit SimHash fingerprints.

Fingerprints are embedded as bit counts of 2-bit segments. The Manhattan
distance of two such vectors never exceeds the number of differing bits, so
links are found by a range join on the grid of counts and then verified on the
fingerprints themselves. Among at most three differing bits one half of the
fingerprint has at most one, so each half is joined to its own cell and the
cells one step away.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlog.llm.common import stored
from playlog.llm.components import components

SHINGLE_WORDS = 3
MAX_BITS = 3
_SEED = 42
_LOW = 0x55555555


def fingerprint_of(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit fingerprint: a bit is set if more than half of the shingle hashes have it."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])
    n = max(1, len(words) - shingle + 1)
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[:n].tolist(), (ends[len(words) - n :] - 1).tolist(), strict=True)
    hashes = np.array([digest(joined[a:b], _SEED) for a, b in spans], dtype="<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    counts = np.add.reduce(bits, axis=0, dtype=np.int32)
    return int(np.packbits(counts * 2 > n, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = SHINGLE_WORDS) -> Column:
    """Fingerprint of the lower-cased words of a text; 0 for a text without words."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, shingle) for t in texts], dtype="int64")

    return hashed(F.coalesce(text, F.lit("")).cast("binary"))


def _cells(prints: DataFrame, near: bool) -> DataFrame:
    """``(half, cell, node, print)``: the cell of each half, or with ``near`` those one step away.

    Two cells one step apart have sums of different parity, so only odd ones
    look around.
    """
    halves = F.array(*[F.shiftrightunsigned("print", 32 * i).bitwiseAND(0xFFFFFFFF) for i in (0, 1)])
    half = prints.select("node", "print", F.posexplode(halves).alias("half", "bits"))
    counted = half.withColumn(
        "cell", F.expr(f"(bits & {_LOW}) + (shiftright(bits, 1) & {_LOW})")
    )
    if not near:
        return counted.select("half", "cell", "node", "print")
    odd = counted.where("bit_count(bits) % 2 = 1")
    steps = [
        F.expr(f"if((shiftright(cell, {2 * i}) & 3) {test}, cell {sign} {4**i}L, null)")
        for i in range(16)
        for test, sign in (("< 2", "+"), ("> 0", "-"))
    ]
    return odd.select("half", F.explode(F.filter(F.array(*steps), lambda c: c.isNotNull())).alias("cell"), "node", "print")


def links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``(a, b)``: nodes whose fingerprints differ in at most ``max_bits`` bits, 3 at most.

    ``prints`` has one row per fingerprint: ``print`` and a ``node`` to name it by.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the grid join finds links of up to 3 bits")
    own = _cells(prints, near=False)
    other = own.select("half", "cell", F.col("node").alias("b"), F.col("print").alias("other"))
    close = F.bit_count(F.col("print").bitwiseXOR(F.col("other"))) <= max_bits
    same = own.join(other, ["half", "cell"]).where((F.col("print") < F.col("other")) & close)
    around = _cells(prints, near=True).join(other, ["half", "cell"]).where(close)
    return same.select(F.col("node").alias("a"), "b").unionByName(around.select(F.col("node").alias("a"), "b"))


def near_duplicates(
    docs: DataFrame, text: str = "text", shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``(doc_id, print, component_id)`` for every document.

    A component holds all documents that chains of links connect; its id is the
    smallest ``doc_id`` in it. Equal fingerprints are merged before the join, so
    a large group of copies costs as much as one document. Documents without
    words share fingerprint 0. Rows with a null ``doc_id`` take part but name a
    component only if no other row can: its id is then null.
    """
    hashed = stored(docs.select("doc_id", fingerprint(F.col(text), shingle).alias("print")), "fingerprints")
    nodes = hashed.groupBy("print").agg(F.min("doc_id").alias("node"))
    found = components(links(nodes.where("node is not null"), max_bits))
    named = nodes.join(found, "node", "left").select(
        F.col("print").alias("_print"), F.coalesce("component", "node").alias("component_id")
    )
    return hashed.join(named, F.col("print") == F.col("_print")).drop("_print")
