"""Token id files: exact round trips, and ids as the tokenizers library gives them."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerlake.llm import token_codec, token_files

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Invented texts: null, empty, blank, special tokens, accents, other white space, long words, a long text.
TEXTS = [None, "", " \n", "A plain sentence.", "<|endoftext|>mid<|startoftext|> x", "ΟΔΥΣΣΕΥΣ É é İ", "no break spaces", "z" * 4000, "it's they'll 1234",
         "one two three four " * 20_000, "A plain sentence.", "日本語 😀"]


@pytest.mark.parametrize("n", [0, 1, 2, 1500, 40_000])
@pytest.mark.parametrize("kind", ["same", "skewed", "even"])
def test_codec_round_trip(n, kind):
    rng = np.random.default_rng(n)
    ids = {"same": np.full(n, 49_000), "skewed": rng.zipf(1.3, n) % 49_408, "even": rng.integers(0, 49_408, n)}[kind].astype(np.uint32)
    held = token_codec.encode(ids)
    assert (token_codec.decode(held) == ids).all()
    if kind == "skewed" and n == 40_000:
        assert held["words"].nbytes < 2 * n
        held["words"][-5] ^= 1
        with pytest.raises(ValueError, match="checksum"):
            token_codec.decode(held)


def test_files_hold_every_id_in_order(spark, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "WORDS_AT_ONCE", 50)
    rows = [(100 - i if i else None, t, "clash") for i, t in enumerate(TEXTS)] + [(95, TEXTS[5], "clash")]  # a repeated row
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    got = token_files.corpus_ids(spark, docs, PATH, end=1, folder=f"{scratch}/ids").collect()
    library = Tokenizer.from_file(PATH)
    start = 0
    expected = []
    for doc_id, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append((doc_id, start, ids))
        start += len(ids)
    assert sorted(((r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in got), key=lambda r: r[1]) == expected


def test_no_rows(spark):
    assert token_files.corpus_ids(spark, spark.createDataFrame([], "doc_id long, text string"), PATH, end=1).count() == 0
