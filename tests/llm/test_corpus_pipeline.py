"""All stages in a row, on small tables. All texts are made up for the test."""

import random

import pytest

import corpus_pipeline
from funnelspark.llm import piece_encoding

DOCUMENTS = "doc_id long, text string, lang string, source string"


def sentence(seed, size=90):
    rng = random.Random(seed)
    return [rng.choice(["ka", "mo", "tu", "ri", "sa"]) + rng.choice(["lin", "dor", "mek", "pas"]) + rng.choice("aeiou") for _ in range(size)]


def run(spark, folder, docs, items):
    spark.createDataFrame(docs, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return corpus_pipeline.run(spark, str(folder))


def test_each_stage_takes_out_its_own(spark, tmp_path):
    base, item = sentence(1), sentence(2, 30)
    edited = base[:40] + ["other"] + base[41:]
    texts = {0: " ".join(base), 1: " ".join(base), 2: " ".join(edited), 3: " ".join(sentence(3) + item + sentence(4)), 4: "12 34", 5: None, 6: ""}
    texts |= {k: " ".join(sentence(k)) for k in range(10, 40)}
    docs = [(k, t, "xx", None if k % 2 else "web") for k, t in texts.items()]
    found = {r.doc_id: r for r in run(spark, tmp_path, docs, [(1, " ".join(item)), (2, None)]).collect()}
    assert set(found) == {1, *range(10, 40)}
    library = piece_encoding.encoder(piece_encoding.default_model()).library
    assert all(list(r.ids) == library.encode(texts[k]) and r.decoded == library.decode(list(r.ids)) for k, r in found.items())


@pytest.mark.parametrize("docs", [[], [(1, None, None, None)]])
def test_nothing_to_keep(spark, tmp_path, docs):
    assert run(spark, tmp_path, docs, []).count() == 0
