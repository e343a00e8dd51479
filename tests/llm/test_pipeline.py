"""Every stage of the corpus pipeline, and all of them together, on documents made up for these tests."""

import random

import pytest

import corpus_pipeline
from platter.llm.decontaminate import drop_contaminated
from platter.llm.mixing import mixed_documents
from platter.llm.secrets import mask_secrets

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copy_no string, found string, _found string, size string, score string"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Good prose, junk, near copies, a benchmark passage, a secret, and odd texts; rows repeat and names clash."""
    rng = random.Random(9)
    prose = lambda n: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))
    good = [prose(80) for _ in range(240)]
    passage = prose(12)
    key = "".join(rng.choices("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghjkmnpq0123456789", k=32))
    texts = {i: t for i, t in enumerate(good)}
    texts |= {1000 + i: "$$$ *** " * 40 for i in range(80)}
    texts |= {2000: good[0] + " more", 2001: f"{prose(40)} {passage} {prose(40)}", 2002: f"{prose(60)} token = {key}", 2003: None, 2004: "", 2005: "z"}
    rows = [(i, t, None if i % 7 == 0 else "en", [None, "a", "b"][i % 3], None if t is None else len(t), "c", "f", "g", "s", "p") for i, t in texts.items()]
    root = str(tmp_path_factory.mktemp("run"))
    spark.createDataFrame(rows + rows[3:5], SCHEMA).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    spark.createDataFrame([(i, int(i < 1000)) for i in texts] + [(0, None)], "doc_id long, quality int").write.parquet(f"{root}/labels.parquet")
    return root, texts, key


def test_stages_do_their_work(spark, corpus):
    root, texts, key = corpus
    docs = spark.read.parquet(f"{root}/documents.parquet")
    ids = lambda df: {r["doc_id"] for r in df.select("doc_id").collect()}
    after = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after[name] = stage(spark, docs, root)
        assert after[name].columns == docs.columns
    assert ids(after["quality"]) >= set(range(240)) and not ids(after["quality"]) & set(range(1000, 1080))
    assert ids(docs) - ids(after["near_copies"]) == set(range(1001, 1080)) | {2000}
    assert ids(docs) - ids(after["decontaminate"]) == {2001}
    masked = {r["doc_id"]: r for r in after["secrets"].collect()}
    assert key not in masked[2002]["text"] and masked[2002]["n_chars"] == len(masked[2002]["text"])
    assert all(masked[i]["text"] == t for i, t in texts.items() if i != 2002)
    mixed = mixed_documents(spark, docs, root)
    assert mixed.columns == [c for c in docs.columns if c != "copy_no"] + ["copy_no"]
    assert {r["copy_no"] for r in mixed.collect()} == {1, 2}


def test_whole_pipeline(spark, corpus):
    root, _, key = corpus
    result = corpus_pipeline.run(spark, root).collect()
    ids = {r["doc_id"] for r in result}
    assert ids <= set(range(240)) | {2002, 2003, 2004, 2005} and len(ids & set(range(240))) > 150
    assert not any(key in (r["text"] or "") for r in result)


def test_stages_take_empty_tables_and_few_columns(spark, corpus, tmp_path):
    root = str(tmp_path)
    for name in ("documents", "benchmark", "labels"):
        spark.read.parquet(f"{corpus[0]}/{name}.parquet").limit(0).write.parquet(f"{root}/{name}.parquet")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, root).count() == 0
    few = spark.createDataFrame([(1, "some text", "a"), (1, None, None)], "doc_id long, text string, source string")
    assert mask_secrets(spark, few, root).count() == drop_contaminated(spark, few, root).count() == 2
