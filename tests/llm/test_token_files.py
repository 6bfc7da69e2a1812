"""Token files: exact round trips, and the ids of the tokenizers library."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tablelearn.llm.token_files import EliasFano, TokenFile, read_token_files, write_file, write_token_files

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, start long"


@pytest.mark.parametrize("top", [0, 1, 50, 10**6, 2**64 - 1])
@pytest.mark.parametrize("count", [0, 1, 7, 3000])
def test_ascending_integers_come_back(count, top):
    rnd = random.Random(count)
    values = np.array(sorted(rnd.randint(0, top) for _ in range(count)), np.uint64)
    stored = EliasFano.of(values)
    assert (stored.values(0, count) == values).all()
    for start in rnd.sample(range(count), min(count, 50)):
        stop = min(count, start + rnd.choice([1, 9, 700]))
        assert (stored.values(start, stop) == values[start:stop]).all()
    if count == 3000:
        used = 8 * (stored.low.nbytes + stored.high.nbytes + stored.ranks.nbytes)
        assert used <= count * (3.3 + np.log2(max(top / count, 1))) + 600


def test_damaged_files_are_refused(scratch):
    path = f"{scratch}/a.tokens"
    assert write_file(path, [(3, b"\1\0\2\0"), (2**62, b"\3\0")], 2) == (2, 3)
    with TokenFile(path) as file:
        assert file.ids_of(0, 2) == [3, 2**62] and file.document(1).tolist() == [3]
    whole = open(path, "rb").read()
    open(f"{scratch}/b.tokens", "wb").write(whole[:-1])
    with pytest.raises(ValueError):
        TokenFile(f"{scratch}/b.tokens")


def test_documents_come_back_in_order(spark, scratch):
    rnd = random.Random(2)
    parts = ["a", "the", "  ", "\n", " \n ", "It's", "12", "é", "日本", "<|endoftext|>", "\x1c", " ", " ", ".", " x", "\t"]
    docs = [(i * 7 - 300, " ".join(rnd.choice(parts) for _ in range(rnd.choice([0, 1, 5, 60])))) for i in range(200)]
    docs += [(50, None), (50, ""), (50, "twice"), (50, "twice"), (None, "no id"), (-(2**63), "first"), (2**63 - 1, "\n" * 300_000)]
    rows = [(*d, 0) for d in docs]
    rnd.shuffle(rows)
    write_token_files(spark.createDataFrame(rows, SCHEMA).repartition(6), VOCABULARY, f"{scratch}/out")
    got = sorted(read_token_files(spark, f"{scratch}/out").collect(), key=lambda r: r["start"])
    tokenizer = Tokenizer.from_file(VOCABULARY)
    want = {}
    for key, text in docs:
        want.setdefault(key, []).append(np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4").tobytes())
    at, found = 0, {}
    for r in got:
        assert r["start"] == at and r["n_tokens"] * 4 == len(r["tokens"])
        at += r["n_tokens"]
        found.setdefault(r["doc_id"], []).append(bytes(r["tokens"]))
    keys = [r["doc_id"] for r in got]
    assert keys == sorted(keys, key=lambda k: (k is not None, k or 0))
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in want.items()}


def test_empty_table(spark, scratch):
    write_token_files(spark.createDataFrame([], SCHEMA), VOCABULARY, f"{scratch}/none")
    assert read_token_files(spark, f"{scratch}/none").collect() == []
