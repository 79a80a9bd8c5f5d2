"""The stages of the corpus pipeline, on rows made up for this test."""

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

SCHEMA = "doc_id bigint, text string, lang string, source string, copy int, doc int, _key string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A data folder with made-up insults as toxic texts, copies, and passages of a benchmark."""
    rng = random.Random(6)
    usual = [a + b for a in ("gar", "wat", "let", "mus", "str", "morn", "tab", "win", "lam", "riv") for b in ("den", "er", "ter", "ic", "eet", "ing")]
    text = lambda n=40: " ".join(rng.choice(usual) for _ in range(n))
    passage = text(30)
    rows, labels = [], []
    for i in range(240):
        toxic = i % 4 == 0
        own = text() + (" dreckword nastyword" if toxic else "")
        rows.append((i, own))
        labels.append((i, int(toxic)))
    clean = [t for i, t in rows if i % 4]
    rows += [(1000 + i, clean[0]) for i in range(5)] + [(1100, clean[1] + " more"), (1200, text(10) + " " + passage), (None, passage), (1300, None), (1301, ""), (1302, None)]
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame([(i, t, "en", [None, "a", "b"][k % 3], 7, 8, "x") for k, (i, t) in enumerate(rows)], SCHEMA)
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, passage), (2, None)], "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages_keep_and_drop_what_they_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = lambda df: sorted((r["doc_id"] for r in df.select("doc_id").collect()), key=lambda i: (i is None, i))
    kept = docs
    stages = dict(corpus_pipeline.STAGES)
    assert len(stages) == 5

    kept = stages["toxicity"](spark, docs, folder)
    assert kept.schema == docs.schema
    assert ids(kept) == [i for i in ids(docs) if i is None or i >= 240 or i % 4]

    before, kept = ids(kept), stages["near_duplicates"](spark, kept, folder)
    assert kept.schema == docs.schema
    assert ids(kept) == [i for i in before if i is None or i not in (1000, 1001, 1002, 1003, 1004, 1100)]

    before, kept = ids(kept), stages["decontamination"](spark, kept, folder)
    assert kept.schema == docs.schema
    assert ids(kept) == [i for i in before if i is not None and i != 1200]

    mixed = stages["mixing"](spark, kept, folder)
    assert mixed.schema == docs.schema
    words = lambda df: sum(len((r["text"] or "").split()) for r in df.collect())
    assert abs(words(mixed) - 1.5 * words(kept)) <= 60
    assert max(r["count"] for r in mixed.groupBy("doc_id").count().collect()) == 2

    rows = stages["sharding"](spark, mixed, folder).collect()
    assert sorted((str(r[:7]) for r in rows)) == sorted(str(tuple(r)) for r in mixed.collect())
    assert len({(r["shard"], r["slot"]) for r in rows}) == len(rows)


def test_no_documents(spark, folder):
    nothing = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, nothing, folder).count() == 0
