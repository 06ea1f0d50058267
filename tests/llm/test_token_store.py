"""Coded token ids: exact round trips of the coder, and a store against direct encoding."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from starloom.llm import token_store
from starloom.llm.pieces import tokenizer_memo
from starloom.llm.words import cut_words, span_hashes

# Texts whose white space, letters or marks could be cut wrongly.
ODD_TEXTS = [
    None, "", " ", "  ", " a", "a ", "a   b\n\n c", "\n", "x \n y", "\x1ca b\x1d", "<|endoftext|>b <|endoftext|>",
    "é ́x ́", "ΣΑΣ İstanbul", "a  b 　 c", "don't 've it's 12 345a", "你好 世界。", "x\x85y \x85 z",
    "\x00 a\x01", "ﬁn Ⅷ", "a\xa0 \xa0 b", "word " * 50, "One, two!! (three) été."]


@pytest.mark.parametrize("n", [0, 1, 5, 1023, 1024, 1025, 131073, 262145, 400_001])
def test_coder_returns_the_ids(n):
    ids = (np.random.default_rng(n).zipf(1.3, n) % 50_000).astype(np.uint32)
    coded = token_store.encode(ids)
    assert np.array_equal(token_store.decode(n, **coded), ids)


def test_coder_is_near_the_entropy():
    ids = (np.random.default_rng(0).zipf(1.3, 600_000) % 2_000).astype(np.uint32)
    share = np.unique(ids, return_counts=True)[1] / len(ids)
    entropy = -(share * np.log2(share)).sum()
    assert len(token_store.encode(ids)["words"]) * 8 / len(ids) < 1.05 * entropy


@pytest.mark.parametrize("name, spaced", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_pieces_give_the_tokenizers_ids(name, spaced):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer, memo = Tokenizer.from_file(path), tokenizer_memo(path, spaced)
    rng = np.random.default_rng(1)
    mixed = ["".join(rng.choice(list("a \n'sé1! Q\t　\xa0"), 30)) for _ in range(500)]
    for _ in range(2):  # first unseen pieces, then known ones
        counts, ids = memo(pa.array(ODD_TEXTS + mixed))
        parts = np.split(ids, np.cumsum(counts)[:-1])
        for text, part in zip(ODD_TEXTS + mixed, parts):
            assert part.tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids, repr(text)


def test_store_keeps_order_places_and_repeated_rows(spark, scratch, monkeypatch):
    monkeypatch.setattr(token_store, "SEGMENT_IDS", 40)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = [(i * 7 % 23, text, "extra") for i, text in enumerate(ODD_TEXTS)] + [(3, "again", "x"), (3, "again", "x"), (None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string").repartition(5)
    token_store.write_tokens(docs, scratch, path)
    tokenizer = Tokenizer.from_file(path)
    wanted = sorted((-1 if i is None else i, tokenizer.encode(t or "", add_special_tokens=False).ids + [0]) for i, t, _ in rows)
    read = sorted(token_store.read_tokens(spark, scratch).collect(), key=lambda r: r["start"])
    assert sorted((-1 if r["doc_id"] is None else r["doc_id"], r["ids"]) for r in read) == wanted
    assert [r["doc_id"] for r in read[1:]] == sorted(i for i, _, _ in rows if i is not None)
    assert [r["start"] for r in read] == np.cumsum([0] + [len(r["ids"]) for r in read])[:-1].tolist()
    digests = {r["start"]: r["ids_crc32"] for r in token_store.token_digests(spark, scratch).collect()}
    assert digests == {r["start"]: zlib.crc32(np.array(r["ids"], "<u4").tobytes()) for r in read}


def test_store_of_no_documents(spark, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_store.write_tokens(spark.createDataFrame([], "doc_id long, text string"), scratch, path)
    assert token_store.token_digests(spark, scratch).count() == 0


def test_repetitive_long_words_have_hashes_of_their_own():
    # Two words made up for the test on which any polynomial modulo a power of two agrees.
    a = "a"
    while len(a) < 4096:
        a += a.translate(str.maketrans("ab", "ba"))
    words = [a, a.translate(str.maketrans("ab", "ba")), "ab", "ba"]
    w = cut_words(pa.array([" ".join(words), *words]))
    hashes = span_hashes(w.texts, w.start, w.end)
    assert len(set(hashes.tolist())) == 4 and hashes[:4].tolist() == hashes[4:].tolist()
