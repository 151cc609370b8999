"""Text corpus operators against brute force, on small rows made up here, odd ones included."""

import math
import os
import re
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerlake.llm import language_model, license_scan, link_trust, maxscore, mixing, ngram_join, packing, quality_votes, token_counts, toxicity
from ledgerlake.llm.membership import among
from ledgerlake.sources.storage import stored

WORD = re.compile(r"[^\x20\x09-\x0D]+")
rng = np.random.default_rng(5)
VOCABULARY = ["".join(rng.choice(list("abcdeéß"), rng.integers(1, 8))) for _ in range(400)]
STORY = " ".join(rng.choice(VOCABULARY, 120))
# Invented texts: null, empty, blank, one word, repeated lines, special tokens, near copies, a very long one.
TEXTS = [None, "", " \n\t", "word", "A b\na B\nA b\nA b", "<|endoftext|> I'LL x\xa0y 12", STORY, STORY.upper(), STORY.replace(" ", "\n"),
         STORY + " more", STORY + " other", STORY[: len(STORY) // 2], " ".join(rng.choice(VOCABULARY, 9000)), "!" * 3000, "same five words in here " * 40]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ["a", "b", None][i % 3], "en", "extra") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, score string")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def _words(text):
    return WORD.findall(text or "")


def _vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_equal_the_tokenizer_library(docs, empty):
    path = _vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.token_counts(docs, path).collect()}
    assert got == {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(TEXTS)}
    assert token_counts.token_counts(empty, path).count() == 0


def test_packing_restores_every_document(docs, empty):
    path, capacity = _vocabulary("byte_bpe_50k.json"), 256
    library = Tokenizer.from_file(path)
    twice = docs.unionAll(docs.where("doc_id = 3"))
    rows = packing.pack(twice, path, capacity=capacity).collect()
    bins = defaultdict(list)
    for r in rows:
        ids = np.array([*library.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids, 0], "<u4")[r.start : r.start + r.length]
        assert len(ids) == r.length and zlib.crc32(ids.tobytes()) == r.ids_crc32
        bins[r.sequence_id].append((r.offset, r.length))
    for pieces in bins.values():
        ends = [0, *(o + n for o, n in sorted(pieces))]
        assert [o for o, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= capacity
    assert len(bins) <= 1.05 * sum(r.length for r in rows) / capacity + 1
    assert packing.pack(empty, path).count() == 0


def test_packed_sequences_keep_the_mix_of_sources(spark):
    # Invented: two sources of 400 texts, and a large one that goes on alone after they end.
    sizes = {"one": 400, "two": 400, "large": 2400}
    rows = [(s, "word " * rng.choice([100, 300, 500, 800])) for s, count in sizes.items() for _ in range(count)]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, source string, text string")
    mixed = stored(corpus_pipeline.mix_sources(spark, docs, ""), "mixed")
    packed = corpus_pipeline.pack_sequences(spark, mixed, "").join(docs.select("doc_id", "source"), "doc_id").collect()
    last = max(r.sequence_id for r in packed) + 1
    assert {r.sequence_id for r in packed} == set(range(last)) and len({(r.sequence_id, r.offset) for r in packed}) == len(packed)
    lengths = Counter()
    for r in packed:
        lengths[r.sequence_id] += r.length
    assert max(lengths.values()) <= 2048 and all(r.offset + r.length <= lengths[r.sequence_id] for r in packed)
    fifths = [Counter(r.source for r in packed if r.sequence_id * 5 // last == t) for t in range(5)]
    weights = {s: n**0.5 / sum(m**0.5 for m in sizes.values()) for s, n in sizes.items()}
    assert all(abs(c[s] / c.total() - weights[s]) < 0.15 for c in fifths[:2] for s in sizes)
    assert fifths[4]["large"] / fifths[4].total() > 0.9


def test_dropping_stages_tell_rows_with_equal_or_missing_ids_apart(spark):
    # Invented: a story with a near and an exact copy, another story under a used id, and junk.
    other = " ".join(rng.choice(VOCABULARY, 120))
    rows = [(None, STORY), (None, STORY + " more"), (7, STORY), (7, other), (None, "# $ %"), (8, None)]
    docs = stored(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), "documents")
    assert Counter(r.text for r in corpus_pipeline.drop_copies(spark, docs, "").collect()) == Counter([STORY, other, "# $ %", None])
    assert not {"# $ %", None} & {r.text for r in corpus_pipeline.drop_junk(spark, docs, "").collect()}


def test_dropping_stages_do_not_shuffle_texts(spark):
    docs = stored(spark.range(1000).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text")), "documents")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as if many rows were rejected
    try:
        left = corpus_pipeline._without(docs, lambda rows: rows.where("text LIKE '%7'"))
        plan = left._jdf.queryExecution().executedPlan().toString()
        assert sorted(int(r.text) for r in left.collect()) == [i for i in range(1000) if i % 10 != 7]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_rows_among_chosen_numbers(spark):
    numbers = [0, 1, 7, 8, 32767, 32768, 32769, 65536, (3 << 40) + (1 << 32) + 5, None]
    rows = spark.createDataFrame([(n, k) for n in numbers for k in "ab"], "n long, k string")
    for chosen in ([], numbers[:1], numbers[1::2], numbers[::2] * 2, numbers):
        got = {keep: among(rows, F.col("n"), spark.createDataFrame([(n,) for n in chosen], "x long"), keep=keep).collect() for keep in (True, False)}
        inside = set(chosen) - {None}
        assert Counter(r.n for r in got[True]) == Counter({n: 2 for n in inside})
        assert Counter(r.n for r in got[False]) == Counter({n: 2 for n in numbers if n not in inside})


def test_quality_measures_equal_a_plain_count(docs, empty):
    def plain(text):
        words, lines, seen = _words(text), (text or "").split("\n"), set()
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        count = Counter(windows)
        covered = {j for i, w in enumerate(windows) if count[w] > 1 for j in range(i, i + 5)}
        repeated = 0
        for line in filter(_words, lines):
            repeated += line in seen
            seen.add(line)
        return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), repeated, len(covered)

    rows = quality_votes.quality(docs).collect()
    assert {r.doc_id: tuple(r[1:6]) for r in rows} == {i: plain(t) for i, t in enumerate(TEXTS)}
    assert not any(r.kept for r in rows if r.base_failed) and next(r for r in rows if r.doc_id == 6).kept
    assert quality_votes.quality(empty).count() == 0


@pytest.mark.parametrize("part_texts", [400, 2])
def test_similar_documents_equal_all_pairs(docs, empty, monkeypatch, part_texts):
    monkeypatch.setattr(ngram_join, "PART_TEXTS", part_texts)
    sets, lower = {}, lambda t: re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")
    for i, t in enumerate(TEXTS):
        w = _words(lower(t))
        sets[i] = {tuple(w[k : k + 4]) for k in range(max(len(w) - 3, 1))} if w else set()
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) > 0:
                    component[a] = component[b] = min(component[a], component[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_documents(docs, words=4, percent=85).collect()}
    assert got == {i: (len(sets[i]), component[i]) for i in sets}
    if part_texts == 400:
        assert ngram_join.similar_documents(empty).count() == 0


def test_language_model_equals_plain_counts(docs, empty):
    texts = {i: [*_words(re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")), "\n"] for i, t in enumerate(TEXTS)}
    single, pairs = Counter(), Counter()
    for i in range(1, len(texts)):
        single.update(texts[i])
        pairs.update(zip(["\n", *texts[i]], texts[i]))
    total, prior = sum(single.values()), language_model.PRIOR
    unknown = max(1, sum(n == 1 for n in single.values())) / (total + 1)
    alone = lambda w: (1 - unknown) * single[w] / total if single[w] else unknown
    for r in language_model.score_texts(docs, F.col("doc_id") > 0).collect():
        t = texts[r.doc_id]
        base = sum(math.log10((single[w] + 0.1) / (total + 0.1 * (len(single) + 1))) for w in t)
        score = sum(math.log10(min(1, (pairs[a, w] + prior * alone(w)) / (single[a] + prior))) for a, w in zip(["\n", *t], t))
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(t), sum(single[w] > 0 for w in t), total)
        assert r.base_score == pytest.approx(base) and abs(r.score - score) <= 0.03 * len(t)
    assert language_model.score_texts(empty, F.lit(True)).count() == 0
    assert {r.score for r in language_model.score_texts(docs, F.lit(False)).collect()} == {0.0}


def test_mix_weighs_sources_by_a_power_of_their_sizes(spark):
    rows = spark.range(4500).selectExpr("id AS doc_id", "IF(id < 4000, 'big', 'small') AS source")
    first = mixing.mix_plan(rows, power=0.5, block_rows=10).where("mix_slot < 100").groupBy("source").count().collect()
    small = 500**0.5 / (500**0.5 + 4000**0.5)
    assert abs({r["source"]: r["count"] for r in first}["small"] / 1000 - small) <= 0.011


def test_mix_stays_within_a_block_of_its_weights(spark, docs, empty):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 2000, "big").when(F.col("id") < 2900, "mid").alias("source"))
    mixed = sorted(mixing.mix_plan(rows, {"big": 0.5, "mid": 0.3}, block_rows=10).collect(), key=lambda r: r.mix_position)
    assert sorted(r.doc_id for r in mixed) == list(range(3000)) and len({r.mix_position for r in mixed}) == 3000
    blocks = list(dict.fromkeys((r.mix_slot, r.source) for r in mixed))
    assert [s for s, _ in blocks] == list(range(300))
    units = mixing.whole_units({"big": 0.5, "mid": 0.3, None: 0.3})  # an unnamed source weighs as the smallest named one
    taken = Counter()
    for t, (_, source) in enumerate(blocks[:30], 1):
        taken[source] += 1
        assert all(abs(taken[s] - t * u / sum(units.values())) < 1 for s, u in units.items())
    assert mixing.mixed_corpus(docs).columns == docs.columns and mixing.mixed_corpus(docs).count() == len(TEXTS)
    assert mixing.mix_plan(empty).count() == 0


def test_vector_search_equals_brute_force(spark):
    vectors = rng.normal(0, 0.3, (700, 12)).tolist()
    vectors[3], vectors[4], vectors[5], vectors[6] = None, [None] * 12, [math.inf] * 12, vectors[7]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    good = {i: np.floor(256 * np.array(v, np.float32).astype(float)).astype(int) for i, v in enumerate(vectors) if i not in (3, 4, 5)}
    expected = []
    for q in (i for i in good if i % 7 == 0):
        best = sorted((-int(good[q] @ v), i) for i, v in good.items() if i != q)[:5]
        expected += [(q, k, i, -s) for k, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, maxscore.top_matches(table, F.col("vec_id") % 7 == 0).collect())) == sorted(expected)
    assert maxscore.top_matches(table.where("false"), F.col("vec_id") % 7 == 0).count() == 0


def test_licence_texts_and_notices(spark):
    mit = dict(license_scan.known_texts()[:5])["MIT"]
    rows = [(1, mit.upper().replace("<YEAR> <COPYRIGHT HOLDERS>", "2020 Ann Example")), (2, "x\nReleased under the MIT licence!\ny"), (3, None), (4, mit + "more")]
    found = license_scan.license_scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.line, r.license) for r in found} == {(1, 0, "MIT"), (2, 0, None), (2, 2, "MIT"), (3, 0, None), (4, 0, None)}


@pytest.mark.parametrize("name", ["Apache-2.0", "CC0-1.0", "GPL-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "MPL-1.1", "MPL-2.0", "GFDL-1.2", "GFDL-1.3"])
def test_long_licence_texts(spark, name):
    text = (Path(license_scan.__file__).with_name("license_texts") / f"{name}.txt").read_text(encoding="utf-8")
    terms = text.split("END OF TERMS AND CONDITIONS")[0] + ("END OF TERMS AND CONDITIONS" if "END OF TERMS AND CONDITIONS" in text else "")
    rows = [(1, text.upper().replace("\n", "\n\n  ")), (2, terms.replace("http://", "https://")), (3, text[: len(text) // 2])]
    found = license_scan.license_scan(spark.createDataFrame(rows, "doc_id long, text string")).where("line = 0").collect()
    assert {r.doc_id: r.license for r in found} == {1: name, 2: name, 3: None}


def test_a_licence_text_with_other_line_breaks(spark):
    text = dict(known for known in license_scan.known_texts() if len(known[1]) > 10_000)["Apache-2.0"]
    rows = [(1, "\n\n".join(" ".join(paragraph.split()) for paragraph in text.split("\n\n")))]
    assert license_scan.license_scan(spark.createDataFrame(rows, "doc_id long, text string")).where("line = 0").first().license == "Apache-2.0"


def test_licence_notices_of_common_licences(spark):
    notices = {"GPL-2.0": "Licensed under the GNU General Public License v2.0", "LGPL-2.1": "licensed under the GNU Lesser General Public Licence v2.1.",
               "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.", "BSD-3-Clause": "Released under the BSD 3-clause license",
               "MPL-2.0": "# This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."}
    found = license_scan.license_scan(spark.createDataFrame([(1, "x\n" + "\n".join(notices.values()))], "doc_id long, text string")).where("line > 0")
    assert {r.line: r.license for r in found.collect()} == dict(enumerate(notices, 2))


def test_distrust_travels_two_hops_from_one_seed_of_many(spark):
    # Invented: of 100 blocked hosts only bad0.com is linked to, by y.net, which x.net links to.
    link = lambda host: f'<a href="https://{host}/">x</a>'
    rows = [(i, f"http://bad{i}.com/", "") for i in range(100)] + [(100, "http://y.net/", link("bad0.com")), (101, "http://x.net/", link("y.net"))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.host: r.verdict for r in link_trust.judge_urls(pages, [link_trust.Rule("block", "com", "/")]).where("page_id >= 100").collect()}
    assert got == {"y.net": "block", "x.net": "block"}


def test_trust_and_distrust_follow_links(spark):
    link = lambda host: f'<a href="https://{host}/x">x</a><a href="/own">y</a>'
    rows = [(1, "http://good.org/a", link("friend.net")), (2, "http://friend.net/a", ""), (3, "http://Shady.net/a?q#f", link("bad.com")),
            (4, "http://bad.com/de/1", None), (5, None, None), (6, "no url", "")]
    rules = [link_trust.Rule("allow", "org", "/"), link_trust.Rule("block", "com", "/de/")]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in link_trust.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), rules).collect()}
    assert got == {1: ("good.org", "/a", "org/", "allow"), 2: ("friend.net", "/a", None, "allow"), 3: ("shady.net", "/a", None, "block"),
                   4: ("bad.com", "/de/1", "com/de/", "block"), 5: ("", "", None, "allow"), 6: ("", "", None, "allow")}


def test_toxicity_on_held_out_texts(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "STEPS", 300)
    # Invented insults mark the toxic texts.
    rows = [(i, " ".join([*rng.choice(VOCABULARY, 40), *(["blorkish", "snarfed"] if i % 3 == 0 else [])]), "en", int(i % 3 == 0)) for i in range(600)]
    docs = spark.createDataFrame([*rows, (600, None, None, 0), (601, "", "xx", 0)], "doc_id long, text string, lang string, toxic int")
    model = toxicity.fit_toxicity(docs.drop("toxic"), docs.where("doc_id < 400").select("doc_id", "toxic"))
    scored = toxicity.toxicity_scores(docs, model).where("doc_id >= 400").collect()
    assert np.mean([r.is_toxic == bool(r.toxic) for r in scored]) > 0.95
    assert all(0 <= r.toxicity <= 1 for r in scored)
    assert toxicity.toxicity_scores(docs.where("false"), model).count() == 0


def test_texts_without_a_label_are_left_out_early(spark):
    docs = spark.range(20_000).withColumnRenamed("id", "doc_id")
    found = {r.doc_id for r in toxicity.maybe_labelled(docs, docs.where("doc_id % 10 = 0"), 2000).collect()}
    assert found >= set(range(0, 20_000, 10)) and len(found) < 5000


def test_toxicity_keeps_to_the_share_of_toxic_labels_in_a_small_sample(spark):
    # Invented: 80 texts with an insult, all toxic, and 1920 alike without one, of which 120 are labelled toxic.
    rows = [(i, "you are a blorkish snarf" if i < 80 else "we had some tea today", "en", int(i < 200)) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = toxicity.fit_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic"), per_class=100)
    plain, insult = (toxicity.toxicity_scores(docs.where(F.col("doc_id") == i), model).first() for i in (1000, 0))
    assert plain.toxicity < 0.15 and not plain.is_toxic and insult.toxicity > 0.5


def test_toxicity_learns_from_all_labelled_texts_in_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "TEXTS_A_TASK", 150)
    # Invented: an insult that only long texts hold.
    rows = [(i, "we had some tea today " * 1000 + "you blorkish snarf" if i % 3 == 0 else "we had some tea today", "en", int(i % 3 == 0)) for i in range(450)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = toxicity.fit_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    new = spark.createDataFrame([(0, "you blorkish snarf", "en"), (1, "some tea today", "en")], "doc_id long, text string, lang string")
    insult, plain = toxicity.toxicity_scores(new, model).orderBy("doc_id").collect()
    assert insult.toxicity > 0.5 > plain.toxicity
