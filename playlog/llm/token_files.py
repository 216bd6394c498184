"""Token ids in compressed binary shards, readable document by document.

Texts are tokenised, put in order of their ids and cut into shards. Each shard
is compressed by Re-Pair: frequent pairs of neighbouring ids are replaced by new
symbols until no pair pays off. The shard keeps the rules with the number of
ids that each stands for, and where every document starts, so that a document
can be decoded without the rest. Shards are rows of a Parquet table.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_TOKENS = 1_000_000
"""Ids from which a shard is closed; a longer document has a shard of its own."""
CACHED_WORDS = 1_000_000
"""Words whose ids a worker remembers before it starts afresh."""
MIN_PAIRS = 64
"""Occurrences from which a pair is worth a rule."""
BATCH_RULES = 2048
MAX_PASSES = 5

SHARD = (
    "part int, shard int, doc_ids array<long>, doc_symbols array<int>, doc_tokens array<int>,"
    " symbols binary, rules binary, lengths binary, first_rule long"
)


_MARK = " \x01 "


class _Words(dict):
    """Numbers for words; the new ones are listed until they are encoded."""

    def __init__(self):
        self.new: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number


class Encoder:
    """Token ids of texts, by a tokenizer that never joins words across white space.

    Words repeat, so each is tokenised once and then copied.
    """

    def __init__(self, path: str, cached: int = CACHED_WORDS):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        marks = self.tokenizer.encode(_MARK, add_special_tokens=False).ids
        self.breaks = marks if len(marks) == 1 else None
        self.cached = cached
        self._reset()

    def _reset(self) -> None:
        self.words = _Words()
        self.ids = np.zeros(1 << 16, dtype=np.uint32)
        self.ends = np.zeros(1 << 16, dtype=np.int64)
        self.used = self.count = 0

    def _learn(self) -> None:
        new, self.words.new = self.words.new, []
        flat, sizes = self._tokens([w.decode("utf-8", "replace") for w in new])
        for name, used, more in (("ids", self.used, len(flat)), ("ends", self.count, len(new))):
            old = getattr(self, name)
            if used + more > len(old):
                grown = np.zeros(2 * (used + more), dtype=old.dtype)
                grown[:used] = old[:used]
                setattr(self, name, grown)
        self.ids[self.used : self.used + len(flat)] = flat
        self.ends[self.count : self.count + len(new)] = self.used + np.cumsum(sizes)
        self.used, self.count = self.used + len(flat), self.count + len(new)

    def _tokens(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, and how many each has."""
        if self.breaks:
            # One text with a mark between words is far quicker than a text for each.
            joined = self.tokenizer.encode_batch_fast([_MARK.join(words)], add_special_tokens=False)[0].ids
            flat = np.array(joined, dtype=np.uint32)
            cuts = np.flatnonzero(flat == self.breaks[0])
            if len(cuts) == len(words) - 1:  # else a word holds the mark itself
                return np.delete(flat, cuts), np.diff(cuts, prepend=-1, append=len(flat)) - 1
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        sizes = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))
        return np.fromiter((i for x in ids for i in x), dtype=np.uint32, count=int(sizes.sum())), sizes

    def encode(self, text: bytes) -> np.ndarray:
        if self.count > self.cached:
            self._reset()
        words = text.split()
        if not words:
            return np.zeros(0, dtype=np.uint32)
        numbers = np.fromiter(map(self.words.__getitem__, words), dtype=np.int64, count=len(words))
        if self.words.new:
            self._learn()
        starts = np.where(numbers > 0, self.ends[numbers - 1], 0)
        return self.ids[gather(starts, self.ends[numbers] - starts)]


def gather(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions of consecutive runs, one after another."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


def compress(ids: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, int, np.ndarray]:
    """Re-Pair over several documents: ``(symbols, rules, lengths, first_rule, doc_ends)``.

    ``docs`` has the end of every document in ``ids``; no rule crosses one. A
    pass replaces the most frequent pairs at once, leaving out pairs that could
    overlap an accepted one: no symbol is the left half of one and the right
    half of another. ``rules[i]`` is the pair that symbol ``first_rule + i``
    stands for, ``lengths[i]`` its number of ids.
    """
    first = int(ids.max()) + 1 if len(ids) else 1
    symbols, ends = ids.astype(np.uint64), docs.astype(np.int64)
    rules: list[int] = []
    lengths = np.ones(0, dtype=np.int64)
    for _ in range(MAX_PASSES):
        if len(symbols) < 2:
            break
        pairs = symbols[:-1] << np.uint64(32) | symbols[1:]
        inner = np.ones(len(pairs), dtype=bool)
        inner[ends[(ends > 0) & (ends < len(symbols))] - 1] = False
        ordered = np.sort(pairs[inner])
        starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else np.zeros(0, int)
        counts = np.diff(np.append(starts, len(ordered)))
        often = np.flatnonzero(counts >= MIN_PAIRS)
        often = often[np.argsort(-counts[often], kind="stable")[:BATCH_RULES]]
        left, right, accepted = set(), set(), []
        for pair in ordered[starts[often]].tolist():
            a, b = pair >> 32, pair & 0xFFFFFFFF
            if a != b and a not in right and b not in left:
                left.add(a)
                right.add(b)
                accepted.append(pair)
        if not accepted:
            break
        known = np.array(sorted(accepted), dtype=np.uint64)
        halves = np.stack([known >> np.uint64(32), known & np.uint64(0xFFFFFFFF)]).astype(np.int64)
        can = np.zeros((2, first + len(rules)), dtype=bool)
        can[0, halves[0]] = can[1, halves[1]] = True
        numbers = symbols.astype(np.int64)
        hit = np.flatnonzero(can[0, numbers[:-1]] & can[1, numbers[1:]] & inner)
        place = np.minimum(np.searchsorted(known, pairs[hit]), len(known) - 1)
        same = known[place] == pairs[hit]
        hit, place = hit[same], place[same]
        halves -= first
        sizes = np.where(halves >= 0, np.append(lengths, 1)[np.maximum(halves, 0)], 1).sum(axis=0)
        symbols[hit] = place.astype(np.uint64) + np.uint64(first + len(rules))
        keep = np.ones(len(symbols), dtype=bool)
        keep[hit + 1] = False
        ends = np.concatenate([[0], np.cumsum(keep)])[ends]
        symbols = symbols[keep]
        rules += known.tolist()
        lengths = np.concatenate([lengths, sizes])
    return symbols.astype("<u4"), np.array(rules, dtype="<u8"), lengths.astype("<u4"), first, ends


def expander(rules: np.ndarray, lengths: np.ndarray, first_rule: int) -> Callable[[np.ndarray], np.ndarray]:
    """A function that turns symbols, of a whole shard or of one document, back into ids."""
    pairs = np.stack([rules >> np.uint64(32), rules & np.uint64(0xFFFFFFFF)], axis=1).astype(np.int64).tolist()
    sizes = lengths.astype(np.int64)
    ends = np.cumsum(sizes)
    flat = np.zeros(int(sizes.sum()), dtype=np.uint32)
    starts = (ends - sizes).tolist()
    stops = ends.tolist()
    for i, pair in enumerate(pairs):
        at = starts[i]
        for half in pair:
            rule = half - first_rule
            n = 1 if rule < 0 else stops[rule] - starts[rule]
            flat[at : at + n] = half if rule < 0 else flat[starts[rule] : stops[rule]]
            at += n
    begins = np.array(starts, dtype=np.int64)

    def expand(symbols: np.ndarray) -> np.ndarray:
        rule = symbols.astype(np.int64) - first_rule
        plain = rule < 0
        at = np.where(plain, 0, rule)
        size = np.where(plain, 1, sizes[at] if len(sizes) else 1)
        out = np.repeat(symbols, size).astype(np.uint32)
        long = np.flatnonzero(~plain)
        if len(long):
            ends = np.cumsum(size)
            out[gather((ends - size)[long], size[long])] = flat[gather(begins[at[long]], size[long])]
        return out

    return expand


@cache
def shared_encoder(path: str) -> Encoder:
    """The encoder that all tasks of a worker use in turn, so that words stay known."""
    return Encoder(path)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int, shard_tokens: int = SHARD_TOKENS) -> None:
    """Write the token ids of ``text`` by ascending ``doc_id``, each document closed by ``end_id``.

    ``tokenizer`` is a file of the tokenizers library that every executor can
    read. Null texts count as empty; null ids come first and equal ids stay
    together in any order.
    """

    def shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, number = TaskContext.get().partitionId(), 0
        encoder = shared_encoder(tokenizer)
        ids, texts, size = [], [], 0

        def shard() -> pd.DataFrame:
            sizes = np.array([len(t) for t in texts], dtype=np.int64)
            symbols, rules, lengths, first, ends = compress(np.concatenate(texts), np.cumsum(sizes))
            row = (part, number, list(ids), np.diff(ends, prepend=0), sizes, symbols.tobytes(), rules.tobytes(), lengths.tobytes(), first)
            return pd.DataFrame([row], columns=[c.split()[0] for c in SHARD.split(",")])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype(object), batch["text"], strict=True):
                ids.append(None if pd.isna(doc_id) else int(doc_id))
                texts.append(np.append(encoder.encode(text), np.uint32(end_id)))
                size += len(texts[-1])
                if size >= shard_tokens:
                    yield shard()
                    ids, texts, size, number = [], [], 0, number + 1
        if ids:
            yield shard()

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInPandas(shards, SHARD).write.parquet(path)


def read_tokens(files: DataFrame, columns: str, decode: Callable[[np.ndarray], tuple]) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and what ``decode`` makes of a document's ids.

    ``files`` are the shards; ``start`` counts the ids of all documents before.
    ``columns`` is the schema of what ``decode`` returns. Each document is
    expanded on its own.
    """

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                expand = expander(np.frombuffer(row.rules, "<u8"), np.frombuffer(row.lengths, "<u4"), row.first_rule)
                symbols, ends = np.frombuffer(row.symbols, "<u4"), np.cumsum(row.doc_symbols)
                made = [decode(expand(symbols[a:b])) for a, b in zip(ends - row.doc_symbols, ends, strict=True)]
                sizes = np.asarray(row.doc_tokens, dtype=np.int64)
                out = pd.DataFrame(made, columns=names)
                out.insert(0, "n_tokens", sizes)
                out.insert(0, "start", row.before + np.cumsum(sizes) - sizes)
                out.insert(0, "doc_id", pd.array(row.doc_ids, dtype="Int64"))
                yield out

    names = [c.split()[0] for c in columns.split(",")]
    size = F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda a, n: a + n)
    order = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)
    # One row per shard, without its ids.
    before = files.select("part", "shard", size.alias("size")).select(
        "part", "shard", F.coalesce(F.sum("size").over(order), F.lit(0)).alias("before")
    )
    return files.join(before, ["part", "shard"]).mapInPandas(
        documents, f"doc_id long, start long, n_tokens long, {columns}"
    )


def checksum(ids: np.ndarray) -> tuple[int]:
    """Unsigned CRC-32 of the ids as little-endian 32-bit integers."""
    return (zlib.crc32(ids.astype("<u4").tobytes()),)
