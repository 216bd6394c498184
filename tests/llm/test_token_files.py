"""Token files: what is read back equals the tokenizer's own ids."""

import os
import zlib

import numpy as np
import pytest

from playlog.llm import token_files
from tests.llm.rows import ODD_TEXTS, documents, odd_documents, prose

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")

pytestmark = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no tokenizer")


def own_ids(texts):
    from tokenizers import Tokenizer

    encode = Tokenizer.from_file(TOKENIZER).encode
    return [[*encode(t or "", add_special_tokens=False).ids, 2] for t in texts]


@pytest.mark.parametrize("shard_tokens", [500, 1_000_000])
def test_round_trip(spark, tmp_path, shard_tokens):
    texts = [prose(i % 20, 100 + i) for i in range(60)] + ODD_TEXTS
    texts += ["It's  DON'T stop\x85here \x01 ok", "<|endoftext|> é ΑΣ   x", "\x01", "a \x01"]
    path = str(tmp_path / "tokens")
    token_files.write_tokens(documents(spark, texts).repartition(5), path, TOKENIZER, 2, shard_tokens)
    rows = token_files.read_tokens(spark.read.parquet(path), "ids array<long>", lambda ids: (ids.tolist(),)).orderBy("doc_id").collect()
    want = own_ids(texts)
    assert [r["ids"] for r in rows] == want
    assert [r["n_tokens"] for r in rows] == [len(w) for w in want]
    assert [r["start"] for r in rows] == np.cumsum([0, *map(len, want[:-1])]).tolist()
    assert token_files.checksum(np.array(want[0]))[0] == zlib.crc32(np.array(want[0], dtype="<u4").tobytes())


def test_rules_shorten_repetitive_ids():
    chance = np.random.default_rng(1)
    phrases = [chance.integers(0, 40_000, 12) for _ in range(30)]
    docs = [np.concatenate([phrases[i] for i in chance.integers(0, 30, 50)]) for _ in range(40)]
    ends = np.cumsum([len(d) for d in docs])
    symbols, rules, lengths, first, stops = token_files.compress(np.concatenate(docs), ends)
    assert len(symbols) < len(np.concatenate(docs)) / 2
    expand = token_files.expander(rules, lengths, first)
    for doc, a, b in zip(docs, np.append(0, stops[:-1]), stops, strict=True):
        assert expand(symbols[a:b]).tolist() == doc.tolist()


def test_odd_rows(spark, tmp_path):
    docs = odd_documents(spark)
    token_files.write_tokens(docs, str(tmp_path / "a"), TOKENIZER, 2)
    rows = token_files.read_tokens(spark.read.parquet(str(tmp_path / "a")), "crc long", token_files.checksum).collect()
    assert len(rows) == docs.count()
    assert [r["start"] for r in rows if r["doc_id"] is None] == [0]
    token_files.write_tokens(docs.limit(0), str(tmp_path / "b"), TOKENIZER, 2)
    assert token_files.read_tokens(spark.read.parquet(str(tmp_path / "b")), "crc long", token_files.checksum).collect() == []
