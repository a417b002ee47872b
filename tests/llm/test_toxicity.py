import random

import pytest

from churnwise.llm import samples, toxicity


def segments_by_definition(values):
    """The best segment, then the best ones on both sides of it."""
    def search(a, b):
        best = max(((sum(values[i:j]), i - j, i, j) for i in range(a, b) for j in range(i + 1, b + 1)), default=(0,))
        if best[0] <= 1e-9:
            return []
        _, _, i, j = best
        return [*search(a, i), (i, j, best[0]), *search(j, b)]
    return search(0, len(values))


def test_segments_equal_their_definition():
    pick = random.Random(7)
    for _ in range(300):
        values = [pick.choice([-0.5, -0.5, pick.uniform(-3, 4)]) for _ in range(pick.randrange(25))]
        known = [(i, v) for i, v in enumerate(values) if v != -0.5]
        found = toxicity.maximal_segments([i for i, _ in known], [v for _, v in known], 0.5)
        assert [x[:2] for x in found] == [x[:2] for x in segments_by_definition(values)]
        assert [x[2] for x in found] == pytest.approx([x[2] for x in segments_by_definition(values)])


def test_finds_passages_of_toxic_words(spark):
    pick = random.Random(4)
    calm = [f"w{i}" for i in range(300)]

    def text(toxic):
        words = pick.choices(calm, k=80)
        if toxic:
            words[40:44] = ["Vile,", "nasty", words[42], "VILE!"]  # made-up insults
        return " ".join(words)

    rows = [(i, text(i % 3 == 0), int(i % 3 == 0)) for i in range(600)]
    labelled = spark.createDataFrame([*rows, (900, "vile", None), (901, None, 0)], "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity_model(labelled)
    assert max(model.scores, key=model.scores.get) in ("vile", "nasty")
    tests = [(i, text(i % 2 == 0), 0) for i in range(60)] + [
        (None, None, 0), (98, "", 0), (97, "İ vile nasty vile", 0), (96, "w1 w2 " * 40_000 + "vile nasty vile", 0)]
    got = toxicity.score_toxicity(spark.createDataFrame(tests, "doc_id long, text string, score int"), model).collect()
    for i, (row, (_, body, _)) in enumerate(zip(got[:60], tests)):
        assert (row.score >= 0.5) == (i % 2 == 0)
        assert [body[p.start:p.end] for p in row.passages] == [" ".join(body.split()[40:44])[:-1]] * (i % 2 == 0)
    assert got[60].score == got[61].score < 0.5 and got[60].passages == got[61].passages == []
    assert [tests[62][1][p.start:p.end] for p in got[62].passages] == ["vile nasty vile"]
    assert [tests[63][1][p.start:p.end] for p in got[63].passages] == ["vile nasty vile"]
    assert toxicity.train_toxicity_model(labelled.where("toxic = 1")).score(0) > 0.5
    assert toxicity.train_toxicity_model(labelled.limit(0)).score(0) == 0.5


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    got = toxicity.document_toxicity(spark, folder).where("held_out").join(
        spark.read.parquet(f"{folder}/labels.parquet").where("toxic IS NOT NULL"), "doc_id")
    toxic, clean = got.where("toxic = 1"), got.where("toxic = 0")
    # Some documents are labelled toxic without any word that others of their kind share.
    assert toxic.where("predicted = 1").count() >= 0.85 * toxic.count() > 0
    assert clean.where("predicted = 0").count() >= 0.98 * clean.count() > 0


def test_sample_holds_chosen_labels_only(spark):
    docs = spark.createDataFrame([(i, f"t{i}", 5) for i in range(1000)], "doc_id long, text string, toxic int")
    labels = docs.selectExpr("doc_id", "CASE WHEN doc_id % 10 < 8 THEN doc_id % 10 % 4 DIV 3 END AS toxic")
    got = samples.labelled_sample(docs, labels.union(labels), "toxic", 150).collect()
    assert len({r.doc_id for r in got}) == len(got)
    assert all(r.toxic == int(r.doc_id % 10 in (3, 7)) and r.text == f"t{r.doc_id}" for r in got)
    ones = sum(r.toxic for r in got)
    assert 110 < ones < 190 and 110 < len(got) - ones < 190
