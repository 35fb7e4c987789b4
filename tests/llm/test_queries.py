"""The ready-made queries on tables made for the test: held-out labels stay unseen, odd tables get whole results."""

import random
from zlib import crc32

import pytest

from kgrank.llm import catalog

WORDS = {"en": "the cat and a dog went over this green hill with their friends".split(),
         "de": "der hund und die katze gingen über einen grünen berg mit freunden".split()}


def held_out(doc_id, folds, fold):
    return crc32(str(doc_id).encode()) % folds == fold


def write(spark, folder, rows, labels):
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score double") \
        .write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    made = []
    for k in range(160):
        lang = ("en", "de")[k % 2]
        text = rng.choices(WORDS[lang], k=30) + ["blorgface"] * (k % 5 == 0)  # an insult made up for the test
        made.append((k, " ".join(text), lang, "web", 0, 0.5))
    return made + [(900, None, None, None, None, None), (901, "", "en", "web", 0, None)]


def test_held_out_labels_change_no_prediction(spark, rows, tmp_folder):
    labels = [(r[0], 1, int("blorgface" in (r[1] or ""))) for r in rows]
    write(spark, f"{tmp_folder}/true", rows, labels)
    other = [(*r[:2], "de" if held_out(r[0], 4, 2) else r[2], *r[3:]) for r in rows]
    write(spark, f"{tmp_folder}/changed", other, [(k, q, 1 - t if held_out(k, 5, 0) else t) for k, q, t in labels])
    for query, folds, fold in ((catalog.toxic_documents, 5, 0), (catalog.document_languages, 4, 2)):
        first, second = ({r.doc_id: r for r in query(spark, f"{tmp_folder}/{name}").collect()} for name in ("true", "changed"))
        assert first.keys() == {r[0] for r in rows}
        assert all(r.held_out == held_out(k, folds, fold) and 0 <= r.score <= 1 for k, r in first.items())
        assert first == second


@pytest.mark.parametrize("query", [catalog.near_duplicates, catalog.exact_duplicates, catalog.mixed_documents,
                                   catalog.packed_documents])
def test_queries_on_tables_without_rows(spark, query, tmp_folder):
    write(spark, tmp_folder, [], [])
    assert query(spark, tmp_folder).count() == 0
