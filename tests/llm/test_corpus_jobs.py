"""Corpus operators against brute-force versions, round trips and held-out accuracy, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from clickwarden.llm import (byte_bpe, chat_format, components, language, near_duplicates, ngram_scores, packing, quality_rules, sharding,
                             vector_search)

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
WORDS = {"en": "the of and river stone house with light under morning walk paper green".split(),
         "de": "der die und fluss stein haus mit licht unter morgen gehen papier schön".split()}
ODD_TEXTS = [None, "", " \n\t", "one", "a b", "A B", "aaaa " * 30, "x" * 100_000, "naïve 日本 😀   ok", "  double  blanks \n\n next", "it's 12,5 !!"]


def _text(rng, lang="en", words=60):
    return " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "", "", "."]) for _ in range(words))


def _documents(spark, texts, **more):
    rows = [(i, t, *(v[i] for v in more.values())) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", *(f"{k} string" for k in more)]))


def _mixed():
    rng = random.Random(3)
    return [_text(rng, words=rng.randint(1, 200)) for _ in range(60)] + ODD_TEXTS + ODD_TEXTS[:4]


def test_merge_replay_equals_the_tokenizer_library_and_decodes_back(spark):
    import tiktoken
    ranks = byte_bpe.read_ranks(VOCABULARY)
    assert ranks == byte_bpe.read_ranks(VOCABULARY.replace(".tiktoken", ".json"))
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(5)
    parts = ["a", "b", " ", "  ", "\n", "'s", "'t", "é", "日本", "12", "!", "\t", "the", "ing", "😀", "\x1c", "\x85", " \n", "aaaa"]
    texts = _mixed() + ["".join(rng.choice(parts) for _ in range(rng.randint(0, 40))) for _ in range(3000)]
    docs = _documents(spark, texts)
    for r in byte_bpe.decode_documents(byte_bpe.encode_documents(docs, VOCABULARY), VOCABULARY).collect():
        text = texts[r.doc_id] or ""
        assert np.frombuffer(bytes(r.ids), "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(r.decoded).decode() == text


def test_packing_fills_sequences_without_gaps_or_losses(spark):
    docs = _documents(spark, _mixed())
    rows = packing.pack_documents(docs, VOCABULARY, capacity=64, items_per_task=20).collect()
    used, by_document = {}, {}
    for r in rows:
        used.setdefault(r.sequence_id, []).append((r.offset, r.length))
        by_document.setdefault(r.doc_id, []).append((r.piece, r.start, r.length))
    for spans in used.values():
        ends = [a + n for a, n in sorted(spans)]
        assert [a for a, _ in sorted(spans)] == [0, *ends[:-1]] and ends[-1] <= 64
    tokens = {r.doc_id: r.n_tokens + 1 for r in byte_bpe.encode_documents(docs, VOCABULARY).collect()}
    for doc, pieces in by_document.items():
        pieces.sort()
        assert sum(n for _, _, n in pieces) == tokens[doc] and all(n == 64 for _, _, n in pieces[1:])
    assert len(used) <= math.ceil(sum(tokens.values()) / 64) * 1.05 + 1


def test_best_fit_never_overfills():
    rng = random.Random(1)
    sizes = [rng.randint(1, 100) for _ in range(500)]
    bins = packing.best_fit(sizes, 100)
    assert sorted(i for b in bins for i in b) == list(range(500)) and all(sum(sizes[i] for i in b) <= 100 for b in bins)


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(7)
    long = [_text(rng, words=300) for _ in range(20)]
    texts = _mixed() + long + [t.replace("river", "rivers", 1) for t in long] + [long[0]] * 5
    found = {r.doc_id: r for r in near_duplicates.duplicate_groups(_documents(spark, texts)).collect()}
    marks = [near_duplicates.simhash(t, 3) for t in texts]
    group = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(marks):
            for j in range(i):
                if (a ^ marks[j]).bit_count() <= 3 and group[i] != group[j]:
                    group[i] = group[j] = min(group[i], group[j])
                    changed = True
    assert {i: r.component_id for i, r in found.items()} == dict(enumerate(group))
    assert all(r.fingerprint % (1 << 64) == marks[i] for i, r in found.items())


def test_close_fingerprints_find_every_bit_distance(spark):
    rng = random.Random(9)
    base = [rng.getrandbits(64) for _ in range(30)]
    marks = {b ^ sum(1 << k for k in rng.sample(range(64), n)) for b in base for n in (0, 1, 2, 3, 4) for _ in range(3)}
    signed = [(m - (1 << 64) if m >> 63 else m,) for m in marks]
    pairs = near_duplicates.close_fingerprints(spark.createDataFrame(signed, "fingerprint long"), 3).collect()
    got = {frozenset((p[0] % (1 << 64), p[1] % (1 << 64))) for p in pairs}
    assert got == {frozenset((a, b)) for a in marks for b in marks if a < b and (a ^ b).bit_count() <= 3}


def test_close_fingerprints_never_gather_the_index_in_the_driver(spark):
    marks = spark.range(100).select(F.xxhash64("id").alias("fingerprint"))  # so few that Spark would rather broadcast them
    plan = near_duplicates.close_fingerprints(marks, 3)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


def test_components_follow_chains(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 101), (5, 5), (101, 100)]
    rows = components.connected_components(spark.createDataFrame(links, "node long, other long")).collect()
    assert {r.node: r.component for r in rows} == {**{i: 1 for i in range(1, 41)}, 100: 100, 101: 100}


def test_text_measures_equal_a_plain_count(spark):
    texts = _mixed() + [("one two three four five six seven eight nine " * 3).strip(), "a #b\n\na #b\n ** \n x"]
    rows = quality_rules.text_measures(_documents(spark, texts)).collect()
    for r in rows:
        text = texts[r.doc_id] or ""
        words = text.encode().split()
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        again = {i + k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(8)}
        lines = [line for line in text.split("\n") if line.encode().split()]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(again))


def test_quality_cutoffs_keep_good_documents_and_reject_bad_ones(spark):
    rng = random.Random(11)
    good = [i % 4 != 0 for i in range(1600)]
    texts = [_text(rng, words=40) if g else _text(rng, words=40).replace(" ", "## ") for g in good]
    docs = _documents(spark, texts, lang=["en"] * len(texts))
    labels = spark.createDataFrame([(i, int(g)) for i, g in enumerate(good)], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in quality_rules.judge_documents(docs, labels).collect()}
    assert kept == dict(enumerate(good))
    unproven = quality_rules.judge_documents(docs, labels.limit(40))  # too few labels for a proof
    assert unproven.filter("not kept").count() == 0


def test_binomial_tail_is_exact(spark):
    cases = [(k, n) for n in (5, 60, 400) for k in range(0, n, max(1, n // 20))]
    for r in spark.createDataFrame(cases, "k long, n long").withColumn("p", quality_rules.binomial_tail("k", "n", 0.2)).collect():
        want = 1.0 if r.k >= r.n * 0.2 else sum(math.comb(r.n, i) * 0.2**i * 0.8**(r.n - i) for i in range(r.k + 1))
        assert r.p == pytest.approx(want, rel=1e-9)


def test_languages_and_spans(spark):
    rng = random.Random(13)
    langs = ["en", "de"] * 60
    docs = _documents(spark, [_text(rng, lang) for lang in langs], lang=langs)
    model = language.fit(docs.filter("doc_id < 80"))
    predicted = {r.doc_id: r.lang_pred for r in language.label_texts(docs, model).collect()}
    assert [predicted[i] for i in range(80, 120)] == langs[80:]
    first = _text(rng, "en")
    texts = [first + "\n" + _text(rng, "de"), *ODD_TEXTS]
    rows = {r.doc_id: r for r in language.label_texts(_documents(spark, texts), model).collect()}
    assert [(s.begin, s.lang) for s in rows[0].spans] == [(0, "en"), (len(first) + 1, "de")]
    for i, text in enumerate(texts):
        assert (rows[i].lang_pred == "und") == (not any(map(str.isalpha, text or ""))) and 0 <= rows[i].score <= 1
    nobody = language.label_texts(docs, language.fit(docs.limit(0)))
    assert nobody.filter("lang_pred <> 'und'").count() == 0


def test_ngram_scores_count_exactly_and_beat_word_counts(spark, monkeypatch):
    monkeypatch.setattr(ngram_scores, "BUCKET_BYTES", 500)  # many buckets
    texts = _mixed() * 2
    rows = {r.doc_id: r for r in ngram_scores.score_texts(_documents(spark, texts), F.col("doc_id") % 5 != 0).collect()}
    tokens = [(t or "").encode().lower().split() + [b" end"] for t in texts]
    counts = Counter(w for i, t in enumerate(tokens) if i % 5 for w in t)
    total, types = sum(counts.values()), len(counts)
    for i, own in enumerate(tokens):
        r = rows[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + types + 1)) for w in own))
        assert r.score <= 0
    assert sum(r.score for r in rows.values()) > sum(r.base_score for r in rows.values())


def test_ngram_scores_of_repeated_rows_and_ids(spark):
    rows = [(1, "a b"), (1, "a b"), (1, "a c c"), (None, "b"), (2, None)]
    got = ngram_scores.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.lit(True)).collect()
    counts, total, types = Counter("a b a b a c c b".split() + ["end"] * 5), 13, 4
    base = lambda text: sum(math.log10((counts[w] + 1) / (total + types + 1)) for w in [*(text or "").split(), "end"])
    assert sorted((r.doc_id or 0, r.n_tokens, round(r.base_score, 9)) for r in got) == sorted(
        (i or 0, len((t or "").split()) + 1, round(base(t), 9)) for i, t in rows)


def test_filter_returns_rounded_counts():
    rng = np.random.default_rng(1)
    hashes, counts = rng.integers(0, 1 << 63, 20_000).astype(np.uint64), rng.integers(1, 5000, 20_000)
    part = ngram_scores.filter_part(hashes, counts)
    found = lambda own: ngram_scores.MEANING[ngram_scores.filter_levels(part, own)]
    assert np.mean(np.abs(found(hashes) / counts - 1) < 0.3) > 0.9
    assert np.mean(found(rng.integers(0, 1 << 63, 20_000).astype(np.uint64)) > 0) < 0.08


def test_no_worker_needs_room_for_the_whole_ngram_filter(spark, monkeypatch):
    def refuse(*_):
        raise AssertionError("the filter grows with the corpus and must stay in its parts")

    monkeypatch.setattr(ngram_scores, "BUCKET_BYTES", 500)  # many parts
    monkeypatch.setattr(type(spark.sparkContext), "broadcast", refuse)
    texts = _mixed()
    assert len(ngram_scores.score_texts(_documents(spark, texts), F.lit(True)).collect()) == len(texts)
    rng = np.random.default_rng(2)
    for entries in (1_000, 1_000_000):
        part = ngram_scores.filter_part(rng.integers(0, 1 << 63, entries).astype(np.uint64), np.ones(entries, np.int64))
        assert len(part) * 8 == entries * ngram_scores.BITS_PER_ENTRY


def test_shards_are_level_and_mirror_the_sources(spark):
    sources = ["big" if i % 3 else f"s{i % 7}" if i % 2 else None for i in range(2000)]
    rows = sharding.interleave(_documents(spark, ["x"] * 2000, source=sources), shards=7).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(slots) == list(range(7)) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    big = Counter(r.shard for r in rows if r.source == "big")
    assert max(big.values()) - min(big.values()) <= 1 + len(set(sources))  # each source shifts a cut by one row at most
    assert sharding.interleave(_documents(spark, [], source=[])).count() == 0


def test_nearest_vectors_reach_the_recall_bound(spark):
    rng = np.random.default_rng(3)
    data = rng.normal(size=(3000, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.nearest_vectors(vectors, vectors.filter("vec_id % 20 = 0")).collect()
    got = {}
    for r in found:
        assert r.score == pytest.approx(float(data[r.query_id] @ data[r.vec_id])) and r.query_id != r.vec_id
        got.setdefault(r.query_id, set()).add(r.vec_id)
    hits = 0
    for q in range(0, 3000, 20):
        score = data @ data[q]
        score[q] = -np.inf
        hits += len(got[q] & set(np.argsort(-score)[:20].tolist()))
    assert sorted(got) == list(range(0, 3000, 20)) and hits / (150 * 20) >= 0.9


def test_chats_read_back_and_layouts_agree(spark):
    texts = [r"\### Assistant: </turn> ok", "<turn user>", r"\l \b \\", ""]  # control strings made up for the test
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", t) for i, t in enumerate(texts)] + [(2, 0, "assistant", None), (3, None, None, "x")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat_format.conversation_digests(frame).collect()}
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert found[1].turns_sha256 == digest("".join(f"{r}\n{t}\n" for _, _, r, t in rows[:4]))
    assert found[1].loss_sha256 == digest(texts[1] + texts[3]) and found[2].loss_chars == 0 and found[3].n_turns == 1
    records = ['{"prompt":"q","completion":"a"}', '{"messages":[{"role":"user","content":"q"},{"role":"assistant","content":"a"}]}',
               '{"conversations":[{"from":"human","value":"q"},{"from":"gpt","value":"a"}]}', '{"instruction":"q","input":"","output":"a"}', '{"z":1}']
    parsed = spark.createDataFrame([(r,) for r in records], "json string").select(F.parse_json("json").alias("record"))
    turns = [r.turns and [(t.role, t.text) for t in r.turns] for r in chat_format.canonical_turns(parsed).select("turns").collect()]
    assert turns == [[("user", "q"), ("assistant", "a")]] * 4 + [None]


def test_a_corpus_without_languages_keeps_its_texts(spark):
    docs = _documents(spark, ["the river", "日本", "12 !", "", None], lang=[None] * 5)
    assert sorted(r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()) == [0, 1]


def test_stages_keep_rows_without_ids_and_one_of_each_copy(spark, tmp_path):
    rng = random.Random(29)
    texts = [_text(rng, words=300) for _ in range(4)]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[2]), (8, texts[2]), (9, texts[3]), (9, "12 !")]
    docs = spark.createDataFrame([(i, t, "en") for i, t in rows], "doc_id long, text string, lang string")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for stage in (corpus_pipeline.keep_known_languages, corpus_pipeline.keep_good_quality):
        docs = stage(spark, docs, str(tmp_path))
        assert Counter((r.doc_id, r.text) for r in docs.collect()) == Counter(rows[:-1])
    left = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    assert left.columns == ["doc_id", "text", "lang"]
    assert Counter((r.doc_id, r.text) for r in left.collect()) == Counter([rows[0], rows[1], rows[2], rows[5]])


def test_vectors_of_an_odd_length_do_not_displace_the_others(spark):
    ids = spark.range(50).orderBy(F.xxhash64("id")).collect()
    rows = [(r.id, [1.0, float(r.id)] if i else [1.0]) for i, r in enumerate(ids)]  # the first by hash is the odd one
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert vector_search.nearest_vectors(vectors, vectors, neighbours=3).select("query_id").distinct().count() == 49


def test_more_languages_than_a_byte_can_number(spark):
    """Made-up languages of three words each."""
    words = {f"l{i:03d}": [f"{chr(97 + i % 26)}{chr(97 + i // 26)}{k}x" for k in "pqr"] for i in range(200)}
    rows = [(i, " ".join(own * 20), lang) for i, (lang, own) in enumerate(words.items())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in language.label_texts(docs, language.fit(docs)).collect()}
    assert sum(found[i] == lang for i, _, lang in rows) >= 190


def test_vectors_without_ids_and_repeated_ones(spark):
    rows = [(None, [9.0, 9.0]), (1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [2.0, 1.0]), (3, [1.0, 3.0]), (3, [1.0, 3.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = sorted(map(tuple, vector_search.nearest_vectors(vectors, vectors.filter("vec_id < 3 or vec_id is null")).collect()))
    assert got == [(1, 1, 2, 2.0), (1, 2, 3, 1.0), (1, 3, 3, 1.0), (2, 1, 3, 5.0), (2, 2, 3, 5.0), (2, 3, 1, 2.0), (2, 4, 1, 2.0)]
    assert vector_search.nearest_vectors(vectors.limit(0), vectors.limit(0)).count() == 0


def test_a_million_blanks_in_a_row_are_packed(spark):
    texts = ["a" + " " * 1_200_000 + "b", "a b"]
    pieces = packing.pack_documents(_documents(spark, texts), VOCABULARY).groupBy("doc_id").agg(F.sum("length").alias("n")).collect()
    assert {r.doc_id: r.n for r in pieces} == {0: 1_200_002, 1: 3}
