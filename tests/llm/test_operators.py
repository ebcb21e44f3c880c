"""Training-data operators on small made-up rows, odd ones included, against brute force and round trips."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from martkit.llm import (
    arrays,
    bpe,
    language_model,
    mixing,
    near_duplicates,
    pivot_index,
    pseudonyms,
    queries,
    repetition,
    sentence_spans,
    suffix_arrays,
    toxicity,
)

SCHEMA = "doc_id long, text string, found string"
ODD = [(1, None, None), (2, "", "x"), (None, "no id here", "x"), (3, "same text twice", None), (3, "same text twice", None), (4, "w" * 70_000, "")]


def _prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefgh") for _ in range(r.randint(2, 7))) for _ in range(n))


def _docs(spark, rows):
    return spark.createDataFrame([(*r, None)[:3] for r in rows], SCHEMA)


OPERATORS = {
    "repetition": lambda d: repetition.repetition_rules(d, "r"),
    "spans": sentence_spans.remove_repeated_spans,
    "substrings": suffix_arrays.remove_repeated_substrings,
    "near": near_duplicates.near_duplicates,
    "pseudonyms": lambda d: pseudonyms.pseudonymize(d, "key", count="n"),
    "model": lambda d: language_model.score_documents(d, language_model.matched_models(d, d), "r"),
    "mix": lambda d: mixing.mix_sources(d, {(None,): 1.0, ("x",): 1.0}, ("found",)),
    "toxicity": lambda d: toxicity.toxicity_scores(d, toxicity.Model(("idiot",), (-3.0, 4.0, 0.0, 0.0, 0.0, 1.0)), "r"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_empty_tables(spark, name):
    docs = _docs(spark, ODD)
    got = OPERATORS[name](docs).collect()
    assert len(got) == len(ODD) if name != "mix" else {r.doc_id for r in got} <= {1, 2, 3, 4, None}
    assert OPERATORS[name](docs.limit(0)).collect() == []


def test_repetition_counts(spark):
    text = "a b c x a b c\nsame line\nsame line\n \n#"
    r = repetition.repetition_rules(_docs(spark, [(1, text)]), "r").first().r
    assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (12, 24, 1, 1, 6)
    assert r.base_failed and not r.kept


def test_near_duplicates_match_brute_force(spark):
    base = _prose(1, 120).split()
    rows = [(k, _prose(100 + k, 60)) for k in range(20)]
    for k in range(20, 60):  # copies with a growing number of changed words
        r = random.Random(k)
        words = list(base)
        for _ in range((k - 20) // 5):
            words[r.randrange(len(words))] = "changed"
        rows.append((k, " ".join(words)))
    sets = {i: {tuple(w[k : k + 3]) for k in range(len(w) - 2)} for i, t in rows for w in [t.split()]}
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and root[a] != root[b]:
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {i: new if x == old else x for i, x in root.items()}
    got = near_duplicates.near_duplicates(_docs(spark, rows), words=3, alike=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), root[i]) for i in sets}


def _sketched(texts):
    """Registers by band, and the fingerprint by which a band's first member is chosen."""
    _, _, data, at = next(arrays.text_chunks(pa.array(texts)))
    sets = near_duplicates.shingle_sets(data, at, 3)
    keys = [np.array([s.sum(), np.bitwise_xor.reduce(arrays.mix(s))]).tobytes() for s in sets]
    return near_duplicates.registers(sets).reshape(len(sets), -1, near_duplicates.BAND), keys


def test_copies_meet_where_a_third_text_leads_each_band(spark):
    words = _prose(1, 120).split()
    pair = [" ".join(words), " ".join(words[:-8])]
    phrases = [" ".join(words[k : k + 3]) for k in range(len(words) - 2)]
    (one, two), keys = _sketched(pair)
    parts, leaders = _sketched(phrases)[0], []
    for band in np.flatnonzero((one == two).all(1)):  # a short text of the phrases that give the band its registers
        quotes = [phrases[k] for k in sorted(set(parts[:, band].argmax(0)))]
        tries = [f" {_prose(k, 1)} ".join(quotes) for k in range(400)]
        found, own = _sketched(tries)
        leaders.append(next(t for t, r, k in zip(tries, found, own) if (r[band] == one[band]).all() and k < min(keys)))
    got = near_duplicates.near_duplicates(_docs(spark, list(enumerate(pair + leaders))), words=3, alike=85).collect()
    assert len(leaders) > 5 and {r.doc_id: r.component_id for r in got} == {k: k if k > 1 else 0 for k in range(len(got))}


def test_repeated_substrings_match_brute_force(spark):
    part = _prose(5, 30)
    rows = [(k, _prose(k, 20) + part[k : k + 90 + k] + _prose(50 + k, 10)) for k in range(12)] + [(20, "ab" * 200), (21, "ba" * 200)]
    first, want = {}, {}
    for i, t in rows:
        b = t.encode()
        gone = bytearray(len(b))
        for k in range(len(b) - 49):
            if first.setdefault(b[k : k + 50], i) < i:
                gone[k : k + 50] = b"\1" * 50
        want[i] = bytes(x for x, g in zip(b, gone) if not g)
    got = suffix_arrays.remove_repeated_substrings(_docs(spark, rows)).collect()
    assert {r.doc_id: bytes(r.rest) for r in got} == want


def test_copies_are_removed_without_storing_their_strings(spark, monkeypatch):
    sizes, store = [], suffix_arrays.stored

    def measured(df):
        df = store(df)
        sizes.extend(os.path.getsize(f.removeprefix("file://")) for f in df.inputFiles())
        return df

    monkeypatch.setattr(suffix_arrays, "stored", measured)
    rows = [(100 * k + copy, _prose(k, 1000)) for k in range(40) for copy in range(10)]
    got = suffix_arrays.remove_repeated_substrings(_docs(spark, rows)).collect()
    assert all(r.n_removed == (r.n_bytes if r.doc_id % 100 else 0) for r in got)
    assert sum(sizes) < sum(len(text) for _, text in rows)


def test_suffix_array_sorts_all_suffixes():
    r = random.Random(3)
    for _ in range(200):
        t = np.array([r.randint(1, 3) for _ in range(r.randint(2, 50))] + [0])
        assert suffix_arrays.suffix_array(t, 100).tolist() == sorted(range(len(t)), key=lambda i: t[i:].tolist())


def test_sentence_runs_stay_once(spark):
    run = "One first made up sentence here. A second one follows it. The third ends the passage. "
    rows = [(1, run + "Own ending one."), (2, "Own start of two. " + run), (3, "One first made up sentence here. Alone.")]
    got = {r.doc_id: (r.text, r.n_removed) for r in sentence_spans.remove_repeated_spans(_docs(spark, rows)).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("Own start of two. ", 3), 3: (rows[2][1], 0)}


def test_passages_within_sentences_are_removed_and_nothing_else(spark):
    # Made-up words. Passages of 60 words stand in the middle of sentences, half of the texts have no stops at all.
    rng = np.random.default_rng(3)
    words = lambda n, stops: " ".join(f"w{k}" + "." * int(stops and k % 15 == 0) for k in rng.integers(0, 5000, n))
    passages = [words(60, k % 2) for k in range(20)]
    rows = [(k, f"{words(40, k % 2)} {passages[k % 20]} {words(40, k % 2)}") for k in range(60)]
    rows += [(100 + k, words(120, k % 2)) for k in range(40)]
    got = {r.doc_id: r for r in sentence_spans.remove_repeated_spans(_docs(spark, rows)).collect()}
    for k, text in rows:
        left = got[k].text.split()
        if 20 <= k < 60:
            gone = len(text.split()) - len(left)
            own = text.split()[:40] + text.split()[100:]
            assert 16 <= gone <= 60 and set(own) <= set(left) and got[k].n_removed
        else:
            assert got[k].text == text and not got[k].n_removed
    said = [(k, " ".join(["again"] * 50)) for k in (1, 2)]  # one word only
    assert {r.doc_id: bool(r.n_removed) for r in sentence_spans.remove_repeated_spans(_docs(spark, said)).collect()}[2]


def test_pseudonyms_keep_format_and_links(spark):
    # Made-up values: a card number with a valid check digit, one without, a phone number and a date.
    text = "4111111111111111 4111111111111112 +1 (456) 555-0186 1984-02-29 me@example.org"
    one, two = (r.text.split(" ") for r in pseudonyms.pseudonymize(_docs(spark, [(1, text), (2, text)]), "key").collect())
    assert one == two and one[1] == "4111111111111112"
    digits = [int(c) for c in reversed(one[0])]
    assert sum(d if k % 2 == 0 else 2 * d - 9 * (d > 4) for k, d in enumerate(digits)) % 10 == 0 and one[0] != text[:16]
    assert one[2] == "+1" and one[3][0] + one[3][4] == "()" and len(one[5]) == 10 and "example.org" not in one[6]


def test_digits_are_permuted(spark):
    every = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("d"))
    assert every.select(pseudonyms.permuted_digits(F.col("d"), "k", "x").alias("p")).distinct().count() == 1000


def test_budgets_go_to_siblings_first():
    leaves = {("a", "x"): (1.0, 10.0), ("a", "y"): (1.0, 1000.0), ("b", "z"): (2.0, 1000.0)}
    assert mixing.budgets(leaves, 400) == {("a", "x"): 10.0, ("a", "y"): 190.0, ("b", "z"): 200.0}
    assert mixing.budgets(leaves | {("a", "y"): (1.0, 50.0)}, 400)["b", "z"] == 340.0


def test_languages_without_a_weight_stay_in_the_mix(spark, tmp_path):
    rows = [(k, _prose(k, 20), [*["en"] * 17, "it", None, "de"][k % 20], "web-0") for k in range(200)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    assert {r.lang for r in queries.mixed_to_weights(spark, str(tmp_path)).collect()} == {"en", "it", None, "de"}


def test_links_of_vectors_match_brute_force(spark):
    r = np.random.default_rng(4)
    centres = r.normal(size=(6, 16))
    v = np.concatenate([centres[r.integers(0, 6, 150)] + r.normal(size=(150, 16)) * 0.1, r.normal(size=(150, 16))])
    rows = [(k, x.tolist(), k % 2) for k, x in enumerate(v)] + [(900, None, 1), (901, [0.0] * 16, 1), (902, [None] * 16, 0), (903, v[0].tolist(), None)]
    got = pivot_index.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    unit = v / np.linalg.norm(v, axis=1, keepdims=True)
    want = ((unit @ unit.T >= 0.93) & (np.arange(300)[:, None] % 2 == np.arange(300) % 2)).sum(1) - 1
    found = {r.vec_id: r.n_links for r in got.collect()}
    assert len(found) == 304 and all(found[k] == 0 for k in range(900, 904))
    assert all(found[k] <= want[k] for k in range(300)) and sum(found.values()) >= 0.9 * want.sum()


def test_links_within_a_dense_cluster_are_found(spark):
    rng = np.random.default_rng(8)
    near = rng.standard_normal(64)
    near = near / np.linalg.norm(near) + 0.25 * rng.standard_normal((2000, 64)) / 8
    vectors = np.vstack([near, rng.standard_normal((4000, 64))])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = spark.createDataFrame([(k, v.tolist(), 1) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r.n_links for r in pivot_index.near_duplicate_vectors(rows).collect()}
    want = (vectors @ vectors.T >= 0.93).sum(1) - 1
    assert all(got[k] <= n for k, n in enumerate(want)) and sum(got.values()) >= 0.9 * want.sum() > 1_000_000


def test_the_only_two_vectors_are_linked(spark):
    rows = [(1, [1.0, 0.0], 0), (2, [1.0, 0.1], 0)]
    got = pivot_index.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert {r.vec_id: (r.n_links, r.component_id) for r in got.collect()} == {1: (1, 1), 2: (1, 1)}


def test_bpe_equals_the_tokenizers_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, r = Tokenizer.from_file(path), random.Random(5)
    texts = ["", "It's <|endoftext|> we'll SEE 12½ Σσ", "a" * 3000, *("".join(r.choice("abst'reé漢 1!\n") for _ in range(40)) for _ in range(300))]
    vocabulary = bpe.read_vocabulary(spark, path)
    ids = _docs(spark, list(enumerate(texts))).select("doc_id", bpe.encode(F.col("text"), vocabulary).alias("ids"))
    for row in ids.withColumn("text", bpe.decode(F.col("ids"), vocabulary)).collect():
        want = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert row.ids == want and row.text == library.decode(want, skip_special_tokens=False)


def test_tokens_of_a_large_batch_come_in_runs():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        vocabulary = bpe.Vocabulary(f.read())
    texts = [None, *["some words " * 40_000] * 8, ""]
    runs = list(bpe.token_runs(vocabulary, iter([pa.array(texts)])))
    assert [len(ids) for run in runs for ids in run] == [0, *[80_000] * 8, 0]
    assert max(len(run.values) for run in runs) < 200_000


def test_toxicity_of_held_out_texts(spark, mid_dir):
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    rows = queries.toxicity_of_documents(spark, mid_dir).join(labels, "doc_id").where("held_out and label is not null").collect()
    assert np.mean([r.predicted == r.label for r in rows]) > 0.9


def test_terms_misspelled_in_their_first_letters_are_found(spark):
    # Made-up texts: insults and harmless prose.
    rows = [(k, f"you {w} {_prose(k, 40)}", 1) for k, w in enumerate(["idiot", "idiots", "stupid"] * 10)]
    rows += [(100 + k, f"you {_prose(100 + k, 41)}", 0) for k in range(60)]
    model = toxicity.fit(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    matcher = toxicity.Matcher(model.entries)
    assert [matcher.match(w) > 0 for w in ("idiot", "1diot", "stipid", "sutpid", "harmless")] == [True, True, True, False, False]


def test_good_documents_score_higher(spark, mid_dir):
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet").select("doc_id", "quality")
    scores = queries.cross_entropy_difference(spark, mid_dir).join(labels, "doc_id").groupBy("quality").agg(F.avg("score")).collect()
    by = {r[0]: r[1] for r in scores}
    assert by[1] > by[0]


def test_pairs_of_rare_words_count_however_they_are_looked_up(spark):
    # Made-up texts: all have the same 3,000 words, each as often; only their order tells the kinds apart.
    words = [f"w{k}" for k in range(3000)]
    orders = [[words[k * step % 3000] for k in range(3000)] for step in (7, 11)]
    rows = [(10 * kind + k, " ".join(order[k:] + order[:k])) for kind, order in enumerate(orders) for k in range(4)]
    docs = _docs(spark, [*rows, (20, "new words here"), (21, " "), (22, None)])
    found = []
    for most in (0, 3000, 1_000_000):
        models = language_model.matched_models(docs.filter("doc_id < 3"), docs.filter("doc_id >= 3"), most_sent=most)
        assert len(models.frequent[0]) <= most
        found.append({r.doc_id: r.r for r in language_model.score_documents(docs, models, "r").collect()})
    scores = found[0]
    assert min(scores[k].score for k in range(4)) > 0.1 > -0.1 > max(scores[k].score for k in range(10, 14))
    assert (scores[0].n_tokens, scores[20].n_tokens) == (3000, 3) and scores[21] == scores[22] == (0, None, None, None)
    for other in found[1:]:
        assert all(other[k] == pytest.approx(scores[k], abs=1e-4) for k in scores if k < 21)


def test_good_documents_are_found_without_shuffling_texts(spark, mid_dir, monkeypatch):
    plans, fit = [], language_model.matched_models

    def explained(target, background):
        plans.append(target._jdf.queryExecution().toString())
        return fit(target, background)

    monkeypatch.setattr(language_model, "matched_models", explained)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for labels above its size
    try:
        queries.cross_entropy_difference(spark, mid_dir)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plans[0] and "SortMergeJoin" not in plans[0]


def test_long_words_match_their_stem():
    # a made-up lexicon and misspellings
    matcher = toxicity.Matcher(("idio*", "moron"))
    assert matcher.features(["you idi" + "o" * 70 + "t", "a m0ron", "a" * 100_000])[:, 1:5].astype(bool).any(1).tolist() == [True, True, False]


def test_tasks_of_the_pipeline_keep_one_python_worker(spark, tmp_path):
    docs = spark.createDataFrame([(1, "one text", "en", "web")], "doc_id long, text string, lang string, source string")
    docs.write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    tokens, mixed = (stage(spark, docs, "") for stage in (corpus_pipeline.tokenize, corpus_pipeline.mix_to_weights))
    assert tokens.first().decoded == "one</w> text</w>" and mixed.count() == 1
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in (tokens, mixed)]
    assert plans[0].count("ArrowEvalPython") == 1 and "ExistingRDD" not in plans[1]
