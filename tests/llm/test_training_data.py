"""Mixing, packing, toxicity scores and the pipeline of all stages."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest

from cohortkit.llm import packing
from cohortkit.llm.mixing import mixed_documents, mixture
from cohortkit.llm.packing import Plan, packed
from cohortkit.llm.toxicity import train

DOCS = "doc_id long, text string, source string, target string"  # target clashes with a result


def test_mixture_meets_targets(spark):
    random = np.random.default_rng(3)
    docs = [(i, "w " * int(random.integers(0, 40)), ["a", "b", "c", None][i * i % 4 if i % 3 else 0], "") for i in range(3000)]
    table = spark.createDataFrame(docs, DOCS)
    rows = mixture(table).orderBy("doc_id").collect()
    assert rows == mixture(table).orderBy("doc_id").collect() and len(rows) == len(docs)
    of = {i: s for i, _, s, _ in docs}
    total = sum(r["size"] for r in rows)
    for source in set(of.values()):
        own = [r for r in rows if of[r["doc_id"]] == source]
        size = sum(r["size"] for r in own)
        assert {r["source_size"] for r in own} == {size}
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 1
        assert own[0]["target"] <= 3 * size
    assert all(r["taken"] <= 3 * r["size"] for r in rows)
    assert sum({of[r["doc_id"]]: r["target"] for r in rows}.values()) == pytest.approx(total)
    mixed = mixed_documents(table)
    assert mixed.columns == table.columns
    copies, texts = {}, {i: t for i, t, _, _ in docs}
    for r in mixed.collect():
        assert r["text"] == texts[r["doc_id"]]
        copies[r["doc_id"]] = copies.get(r["doc_id"], 0) + 1
    assert all(abs(copies.get(r["doc_id"], 0) * r["size"] - r["taken"]) < max(1, r["size"]) for r in rows)
    assert sum(copies.get(r["doc_id"], 0) * r["size"] != r["taken"] for r in rows) <= len(set(of.values()))


def test_mix_of_sources_with_one_document_each_keeps_texts_whole(spark):
    docs = spark.createDataFrame([(i, f"d{i} " + "w " * 99, f"site{i}", "") for i in range(400)], DOCS)
    texts = [r["text"] for r in mixed_documents(docs).collect()]
    assert {len(t.split()) for t in texts} == {100} and 350 < len(texts) < 450


def test_mixture_of_odd_tables(spark):
    assert mixture(spark.createDataFrame([], DOCS)).count() == 0
    rows = mixture(spark.createDataFrame([(1, None, None, ""), (None, "", "a", "")], DOCS)).collect()
    assert [(r["size"], r["target"], r["taken"]) for r in rows] == [(0, 0.0, 0)] * 2
    rows = mixture(spark.createDataFrame([(1, "a b", "s", ""), (1, "a b", "s", "")], DOCS)).collect()
    assert [r["taken"] for r in rows] == [2, 2]


@pytest.mark.parametrize("seed", range(5))
def test_plan_places_every_rest_once(seed):
    random = np.random.default_rng(seed)
    counts = np.where(random.random(64) < 0.4, random.integers(0, 30, 64), 0)
    counts[0] = 0
    plan, taken = Plan.of(counts), {}
    for length in range(1, 64):
        for rank in range(counts[length]):
            pieces = plan.pieces(length, rank)
            assert sum(p[1] for p in pieces) == length
            for _, size, sequence, offset in pieces:
                taken.setdefault(sequence, []).append((offset, size))
    assert sorted(taken) == list(range(plan.sequences))
    for parts in taken.values():
        end = 0
        for offset, size in sorted(parts):
            assert offset == end
            end += size
        assert end & (end - 1) == 0 and end <= 64


def test_packed_ids_are_the_tokenizer_s(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [None, "", "Hello, world's end.", "İstanbul ΣΑΣ été a b 12ab ... 中文", "many words " * 3000, "Hello, world's end."]
    docs = spark.createDataFrame([(min(i, 4), t, "", "") for i, t in enumerate(texts)], DOCS)
    rows = packed(docs, path, window=256).collect()
    tokenizer = Tokenizer.from_file(path)
    wanted = sorted(np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes() for t in texts)
    found, lengths = {}, {}
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["start"])):
        found.setdefault((r["doc_id"], r["doc_tokens"]), []).append(bytes(r["ids"]))
        lengths[r["sequence_id"]] = lengths.get(r["sequence_id"], 0) + r["length"]
    assert sorted(map(b"".join, found.values())) == wanted
    assert all(n & (n - 1) == 0 and n <= 256 for n in lengths.values())
    assert packed(spark.createDataFrame([], DOCS), path).count() == 0


def test_one_text_of_many_words_keeps_few_of_them(monkeypatch):
    monkeypatch.setattr(packing, "CACHED_WORDS", 100)
    encoder = packing.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    text = " ".join(f"word{i % 700}, ab" for i in range(2000))
    assert encoder.ids(text) == np.array(encoder.whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    assert len(encoder) <= 100 and len(encoder.parts) <= 200


def test_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [batch.num_rows]})

    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    with packing.small_batches(spark, 300):
        assert [r["n"] for r in spark.range(0, 1000, 1, 1).mapInArrow(sizes, "n long").collect()] == [300, 300, 300, 100]
    assert spark.conf.get(name) == before


def test_toxicity_on_held_out_texts(spark):
    random = np.random.default_rng(4)  # the words, toxic ones too, are made up for the test
    texts = [" ".join(f"w{n}" for n in random.zipf(1.3, 60) % 5000) + (f" vile{random.integers(0, 9)}!" if i % 8 == 0 else "") for i in range(1600)]
    docs = spark.createDataFrame([*enumerate(texts), (9000, None), (9001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 8 == 0)) for i in range(1600) if i % 5] + [(None, None), (3, 0)], "doc_id long, toxic int")
    model = train(docs, labels)
    scores = {r["doc_id"]: r["s"] for r in docs.select("doc_id", model.scores("text").alias("s")).collect()}
    right = [(scores[i] >= 0.5) == (i % 8 == 0) for i in range(0, 1600, 5)]
    assert np.mean(right) > 0.97 and scores[9000] == scores[9001] < 0.5
    assert model.score("VILE77") > 0.5
    assert train(docs, labels.where("toxic = 0")).score("vile1") < 0.5
    assert train(docs.limit(0), labels.limit(0)).score(None) < 0.5


def test_stages_keep_rows_without_an_id_of_their_own(spark):
    """Null and repeated ids, each with a text of its own, and one near copy under the same id."""
    import corpus_pipeline

    texts = [" ".join(f"{name}{i}" for i in range(100)) for name in "abcd"]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (7, texts[3] + " more")]
    docs = spark.createDataFrame([(i, t, "s", "") for i, t in rows], DOCS)
    assert {r["text"] for r in corpus_pipeline.without_exact_copies(spark, docs, "").collect()} == {t for _, t in rows}
    left = corpus_pipeline.without_near_copies(spark, docs, "").collect()
    assert len(left) == 4 and {r["text"][0] for r in left} == set("abcd")
    assert {r["text"] for r in mixed_documents(docs).collect()} == {t for _, t in rows}


def test_toxicity_in_a_rare_language(spark):
    """All words, toxic ones too, are made up for the test; the rare language has 1.8 % of the toxic texts."""
    random = np.random.default_rng(5)

    def text(i):
        rare, toxic = i % 2000 < 36, i < 2000
        return " ".join(f"{'q' if rare else 'w'}{n}" for n in random.integers(0, 300, 12)) + toxic * (" zlokar" if rare else f" vile{i % 9}")

    docs = spark.createDataFrame([(i, text(i)) for i in range(14_000)], "doc_id long, text string")
    model = train(docs, docs.select("doc_id", (docs.doc_id < 2000).cast("int").alias("toxic")))
    assert model.score("q1 q2 q3 zlokar") > 0.5 > model.score("q1 q2 q3")
    assert model.score("w1 w2 vile3") > 0.5 > model.score("w1 w2")


def test_near_copies_stage_drops_copies_that_are_80_percent_alike(spark):
    import corpus_pipeline

    words = [f"w{i}" for i in range(204)]  # 200 runs; new last words leave 180 of 220, or 150 of 250
    docs = [(0, words), (1, words[:184] + ["x"] * 4 + [f"x{i}" for i in range(16)]), (2, words[:154] + [f"y{i}" for i in range(50)])]
    table = spark.createDataFrame([(i, " ".join(w), "s", "") for i, w in docs], DOCS)
    assert {r["doc_id"] for r in corpus_pipeline.without_near_copies(spark, table, "").collect()} == {0, 2}


def test_pipeline_stages(spark, root):
    import corpus_pipeline

    docs = spark.read.parquet(f"{root}/sf0.001/documents.parquet")
    pieces = corpus_pipeline.run(spark, f"{root}/sf0.001")
    known = {r[0] for r in docs.select("doc_id").collect()}
    assert {r[0] for r in pieces.select("doc_id").distinct().collect()} <= known and pieces.count() > 50
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, f"{root}/sf0.001").columns == docs.columns
        assert stage(spark, docs.limit(0), f"{root}/sf0.001").count() == 0
