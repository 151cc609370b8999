"""Token alignment against a plain count over a few texts."""

import hashlib
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from ledgerlake.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]
PATHS = [os.path.join(FOLDER, n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
# Invented texts: null, empty, blank, scripts and signs that the vocabularies cut differently, special strings, one that B changes.
TEXTS = [None, "", " ", "Hello  world\n\n\tindentation", "Straße déjà-vu 12345.67", "日本語のテキスト 😀😀", "<|endoftext|> </s> <0x41>", "a▁b",
         "unbelievably misaligned tokenisations " * 30, "x" * 500, " " * 300 + "end", "unbelievably", "unbelievably"]


def _plain(texts):
    first = Tokenizer.from_file(PATHS[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    symbols = {s: b for b, s in enumerate(alignment._byte_symbols())}
    docs = []
    for text in texts:
        groups = []
        if text:
            a = [(i, bytes(symbols[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
            b = [(i, bytes([i - 3]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()) for i in second.encode(text)]
            if b"".join(x for _, x in a) == b"".join(x for _, x in b) == (" " + text).encode():
                ends = []
                for side in (a, b):
                    at, found = 0, []
                    for i, x in side:
                        at += len(x)
                        found.append((at, i))
                    ends.append(found)
                start = 0
                for cut in sorted({e for e, _ in ends[0]} & {e for e, _ in ends[1]}):
                    groups.append(tuple([i for e, i in side if start < e <= cut] for side in ends))
                    start = cut
        docs.append(groups)
    links = [Counter((a, b) for g in groups for a in g[0] for b in g[1]) for groups in docs]
    held = Counter(pair for c in links for pair in c)
    most = defaultdict(int)
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    for groups, c in zip(docs, links):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        yield (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(c.values()), sum(n for p, n in c.items() if held[p] == most[p[0]]),
               sum(n * held[p] for p, n in c.items()), hashlib.sha256(text.encode()).hexdigest() if text else "")


@pytest.mark.parametrize("frequent, at_once", [(1 << 18, 1 << 21), (5, 10)])
def test_alignment_equals_a_plain_count(spark, monkeypatch, frequent, at_once):
    monkeypatch.setattr(alignment, "FREQUENT_PAIRS", frequent)
    monkeypatch.setattr(alignment, "PAIRS_AT_ONCE", at_once)
    monkeypatch.setattr(alignment, "CHARS_AT_ONCE", 100 * at_once)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, pairs string")
    got = {r[0]: tuple(r)[1:] for r in alignment.alignment(docs, *PATHS).collect()}
    assert [got[i] for i in range(len(TEXTS))] == list(_plain(TEXTS))


def test_no_rows(spark):
    assert alignment.alignment(spark.createDataFrame([], "doc_id long, text string"), *PATHS).count() == 0
