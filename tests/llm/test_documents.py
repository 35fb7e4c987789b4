"""Classifiers, mixing, packing and token shards, on texts made for the test."""

import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from kgrank.llm import language, mixing, packing, token_shards, toxicity

SYLLABLES = {"xa": ["tor", "en", "ish", "wa", "the"], "xb": ["chu", "lé", "ou", "eau", "mi"],
             "xc": ["szt", "krz", "ow", "ię", "cz"]}


def invented(rng, lang, n=60):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(4)
    langs = [rng.choices(list(SYLLABLES), (6, 3, 1))[0] for _ in range(600)]
    rows = [(k, invented(rng, lang), lang, f"s{k % 3 and k % 20}") for k, lang in enumerate(langs)]
    rows += [(600, None, "xa", None), (601, "", None, "s1"), (602, "12 34 !", None, "s1"), (603, "tor", None, "s1")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").cache()


def test_language_of_held_out_texts(docs):
    model = language.learn(docs, F.col("doc_id") % 4 != 2)
    got = {r.doc_id: r for r in language.identify(docs, model).collect()}
    held = [r for k, r in got.items() if k % 4 == 2 and k < 600]
    assert sum(r.lang_pred == r.lang for r in held) >= 0.98 * len(held)
    assert [got[k].lang_pred for k in (600, 601, 602)] == ["und"] * 3 and got[603].lang_pred == "xa"
    assert all(0 <= r.score <= 1 for r in got.values())
    assert language.identify(docs, language.learn(docs.limit(0))).filter("lang_pred <> 'und'").count() == 0


def test_misspelt_insults_are_found(spark):
    # Invented insults; the held-out ones are misspelt forms that training has not seen.
    rng = random.Random(6)
    texts, label = [], []
    for k in range(400):
        found = invented(rng, "xa", rng.choice((20, 300))).split()
        if k % 2:
            found[rng.randrange(len(found))] = rng.choice(["grumblor", "snarkwit", "blightor"])
        texts.append(" ".join(found))
        label.append(k % 2)
    model = toxicity.fit(texts, np.array(label))
    clean = [invented(rng, "xa", 100) for _ in range(100)]
    bad = [f"{t} {rng.choice(['grumblorr', 'snarkwitt', 'blighttor'])} {t}" for t in clean]
    assert sum(model.score(t) >= 0.5 for t in bad) >= 90 and sum(model.score(t) >= 0.5 for t in clean) <= 5
    assert model.score(None) == model.score("") < 0.5
    table = spark.createDataFrame([(bad[0], 1), (None, 2)], "text string, score_of int")
    assert [r.score for r in toxicity.score(table, model).collect()] == [model.score(bad[0]), model.score(None)]


def test_fitting_toxicity_needs_little_memory_for_each_gram():
    # Texts and labels are made up for this test.
    words = ["tree", "river", "stone", "cloud", "meadow", "harbour", "window", "garden"]
    texts = [" ".join(words[(k * j) % 8] + str(j % 97) for j in range(500)) for k in range(250)]
    grams = sum(int(counts.sum()) for text in texts for _, counts, _ in toxicity.passages(text))
    tracemalloc.start()
    toxicity.fit(texts, np.arange(250) % 2, rounds=1, steps=2)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 20 * grams


def by_source(rows, value):
    total = Counter()
    for r in rows:
        total[r.source] += value(r)
    return total


def test_mixing_meets_targets_of_sources_and_classes_together(spark):
    rng = random.Random(8)
    poor = [rng.random() < (0.5 if k % 4 == 0 else 0.2) for k in range(800)]
    rows = [(k, invented(rng, "xb" if poor[k] else "xa", rng.randrange(5, 80)), f"s{k % 4 and k % 3}") for k in range(800)]
    rows += [(None, None, None), (None, "", "s0"), (5, rows[5][1], None), (5, rows[5][1], "s1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    labels = spark.createDataFrame([(k, int(not poor[k])) for k in range(0, 800, 3)], "doc_id long, quality int")
    model = mixing.learn(docs, labels)
    got = mixing.mix(docs, "source", model, {"s0": 1, "s1": 1, "s2": 2}, {"0": 0.4}).collect()
    assert len(got) == len(rows) and got[0].classes == ["0", "1"] and got[0].unmet <= 1e-4
    assert sum((r.posterior[0] > 0.5) == poor[r.doc_id] for r in got if r.doc_id is not None) > 0.97 * len(got)
    n, q = np.array([r.n_tokens for r in got]), np.array([r.posterior for r in got])
    rate = np.array([r.rate for r in got])
    total = by_source(got, lambda r: r.n_tokens * r.rate)
    assert abs(total["s1"] / total["s0"] - 1) < 0.001 and abs(total["s2"] / total["s0"] - 2) < 0.002
    before, after = n @ q, (n * rate) @ q
    assert abs(after[0] / after[1] / (0.4 * before[0] / before[1]) - 1) < 0.002
    # The least change of rates that meets all targets, from a plain solver; no rate reaches zero here.
    names = sorted(total, key=str)
    member = np.hstack([np.array([[r.source == s for s in names] for r in got], float), q])
    goal = np.concatenate(([total[s] for s in names], after))
    root = np.sqrt(n)[:, None]
    plain = 1 + member @ np.linalg.lstsq((root * member).T @ (root * member), goal - n @ member, rcond=1e-9)[0]
    assert plain.min() > 0 and np.abs(plain - rate)[n > 0].max() < 0.01


def test_mixing_repeats_but_never_drops(docs, spark):
    labels = docs.select("doc_id", (F.col("lang") != "xb").cast("int").alias("quality"))
    again = mixing.repeated(docs, "source", mixing.learn(docs, labels), {"0": 0.7})
    assert again.columns == docs.columns
    assert again.select("doc_id").distinct().count() == 604 and again.count() > 604
    held = mixing.mix(docs, "source", mixing.learn(docs, labels), favour={"0": 0.7}, least=1.0)
    assert held.agg(F.min("rate")).first()[0] >= 1 and held.first().unmet <= 1e-4
    bare = mixing.mix(docs, "source", mixing.learn(docs, labels.filter("quality = 1")))
    assert bare.count() == 604 and bare.first().posterior == [1.0]
    assert mixing.mix(docs.limit(0), "source").count() == 0


def test_mixing_steers_sources_that_texts_do_not_tell(docs):
    rows = [r for r in mixing.mix(docs, "source").collect() if r.source]
    before, after = Counter(), Counter()
    for r in rows:
        before[r.source] += r.n_tokens
        after[r.source] += r.n_tokens * r.rate
    even = {k: n ** 0.7 for k, n in before.items()}
    assert before["s0"] > 0.3 * before.total()
    assert all(abs(n / after.total() - even[k] / sum(even.values())) < 0.001 for k, n in after.items())


def test_packing_holds_every_token_and_no_conflict(docs):
    twins = docs.unionByName(docs.filter("doc_id < 30")).unionByName(docs.limit(1).withColumn("text", F.repeat(F.lit("a "), 500)))
    rows = packing.pack_texts(twins, capacity=200, places=2).collect()
    bins, texts = {}, {r.doc_id: r.text for r in docs.collect()}
    for r in rows:
        bins.setdefault(r.bin_id, []).append(r)
    for held in bins.values():
        assert sum(r.n_tokens for r in held) <= 200
        full = [texts[r.doc_id] for r in held if r.n_tokens]
        assert len(full) == len(set(full))
        assert all(sum(r.source == s for r in held) <= 2 for s in {r.source for r in held} - {None})
    want = sum(len((r.text or "").split()) for r in twins.collect())
    assert sum(r.n_tokens for r in rows) == want and {r.doc_id for r in rows} == set(texts)


def test_packing_fills_bins_from_a_table_sorted_by_source(spark):
    rows = [(k, f"s{k // 500}", 100) for k in range(4000)]
    table = spark.createDataFrame(rows, "doc_id long, source string, n long").coalesce(8)
    got = packing.pack(table, F.col("n"), F.col("source"), F.lit(None).cast("long"), capacity=2000, places=4)
    assert got.count() == 4000 and got.select("bin_id").distinct().count() <= 210  # 200 full bins would do


def test_best_fit_takes_the_tightest_compatible_bin():
    assert packing.best_fit([7, 6, 3, 4], list("abcd"), [1, 2, 3, 4], 10, 1) == [0, 1, 0, 1]
    assert packing.best_fit([7, 6, 3], list("abc"), [1, 2, 1], 10, 1) == [0, 1, 1]  # bin 0 holds its copy
    assert packing.best_fit([7, 6, 3], list("aba"), [1, 2, 3], 10, 1) == [0, 1, 1]  # bin 0 holds its source


def test_places_are_a_permutation():
    for total in (1, 2, 3, 1000, 4097):
        found = token_shards.place(np.arange(total), total, key=9)
        assert sorted(found) == list(range(total))
    assert (token_shards.place(np.arange(1000), 1000, 1) != token_shards.place(np.arange(1000), 1000, 2)).any()


def test_shards_hold_all_tokens_and_reading_resumes(docs, tmp_folder):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    report = token_shards.write_shards(docs, path, tmp_folder, length=64, per_shard=50).collect()
    rows = list(token_shards.read_sequences(tmp_folder, length=64, per_shard=50))
    assert len(rows) == sum(r.n_sequences for r in report) and len(report) == -(-len(rows) // 50)
    late = list(token_shards.read_sequences(tmp_folder, 75, length=64, per_shard=50))
    assert all((a == b).all() for a, b in zip(late, rows[75:], strict=True))
    # Back in writing order, the sequences spell the texts.
    ranks = token_shards.load_ranks(path)
    spelt = {v: k for k, v in ranks.items()} | {len(ranks): b"\0"}
    order = token_shards.place(np.arange(len(rows)), len(rows), 1)
    text = b"".join(spelt[int(t)] for k in order for t in rows[k])
    found = [x for x in text.decode().split("\0") if x]
    assert sorted(found) == sorted(r.text for r in docs.collect() if r.text)


def test_shards_of_texts_without_breaks(spark, tmp_folder):
    texts = [" " * 1_000_000, "a" * 1_000_000, "\n\t" * 60_000 + "end", "".join(random.Random(1).choices("abcdefgh", k=300_000)), None]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
    token_shards.write_shards(docs, path, tmp_folder, length=512, per_shard=100)  # written on return
    ranks = token_shards.load_ranks(path)
    rows = np.array(list(token_shards.read_sequences(tmp_folder, length=512, per_shard=100)))
    ids = rows[token_shards.place(np.arange(len(rows)), len(rows), 1)].ravel().tolist()
    token = {k: t for t, k in ranks.items()} | {len(ranks): b"\0"}
    found = b"".join(map(token.__getitem__, ids)).decode().rstrip("\0").split("\0")
    assert sorted(found) == sorted(t for t in texts if t)
    assert token_shards.write_shards(docs.limit(0), path, f"{tmp_folder}/none").count() == 0


def test_mixing_leaves_columns_named_like_its_results(spark):
    rows = [(k, "a b c", "x" if k % 5 else "y", k, 0.5) for k in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_tokens long, rate double")
    got = mixing.repeated(docs, "source")
    assert got.columns == docs.columns and {tuple(r) for r in got.collect()} == set(rows)
    assert 0 <= mixing.mix(docs, "source").first().unmet <= 1e-4
