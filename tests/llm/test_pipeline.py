import random

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, scratch):
    pick = random.Random(6)
    words = ["".join(pick.choices("abcdefghij", k=6)) for _ in range(5000)]
    text = lambda n: " ".join(pick.choices(words, k=n))
    passage, item, copied = text(70), text(30), text(300)
    rows = [
        (1, text(200)), (2, copied), (3, copied.replace(words[0], "x") + " end"), (4, text(40) + "\n" + passage), (5, passage + "\n" + text(40)),
        (6, text(80) + " " + item + " " + text(20)), (7, None), (8, ""), (9, "12 34"), (10, passage), (None, text(50)), (11, text(9000)),
    ]
    docs = [(i, t, "en", None, None if t is None else len(t), "extra") for i, t in rows]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long, score string").write.parquet(
        f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    table = spark.read.parquet(f"{scratch}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, table = table, stage(spark, table, scratch)
        assert table.columns == before.columns
        path = f"{scratch}/stage-{len(kept)}"
        table.write.parquet(path)
        table = spark.read.parquet(path)
        kept.append({r.doc_id for r in table.select("doc_id").collect()})
    assert kept == [
        {1, 2, 3, 4, 5, 6, 10, 11, None},  # without letters: 7, 8, 9
        {1, 2, 3, 4, 5, 6, 11, None},  # nothing left of 10
        {1, 2, 4, 5, 6, 11, None},  # 3 nearly equals 2
        {1, 2, 4, 5, 11, None},  # 6 holds a test item
    ]
    five = table.where("doc_id = 5").first()
    assert passage not in five.text and five.n_chars == len(five.text)
    packed = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in packed.collect()} == kept[-1]


def test_documents_without_language_labels_stay(spark, scratch):
    docs = spark.createDataFrame(
        [(1, "some words", None), (2, "слова", None), (3, None, None), (4, "", None), (5, "12 _ 34", None), (None, "more", None)],
        "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, scratch)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {1, 2, None}


def test_rows_that_share_an_id_are_judged_by_their_own_text(spark, scratch):
    pick = random.Random(7)
    words = ["".join(pick.choices("abcdefghij", k=6)) for _ in range(5000)]
    text = lambda n: " ".join(pick.choices(words, k=n))
    passage, item = text(70), text(30)
    table = lambda rows: spark.createDataFrame([(i, t, "en") for i, t in rows], "doc_id long, text string, lang string")
    result = lambda stage, rows: sorted(((r.doc_id, r.text) for r in stage(spark, table(rows), scratch).collect()), key=str)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    a, b, c, d = (text(60) for _ in range(4))
    rows = [(1, a), (1, a), (1, None), (None, b), (None, "")]
    assert result(corpus_pipeline.keep_known_languages, rows) == sorted([(1, a), (1, a), (None, b)], key=str)
    rows = [(1, passage), (2, f"{passage}\n{a}"), (2, b), (3, passage), (3, c)]
    assert result(corpus_pipeline.drop_repeated_lines, rows) == sorted([(1, passage), (2, a), (2, b), (3, c)], key=str)
    rows = [(1, a), (1, a), (1, b), (2, a), (2, c), (None, c), (None, d), (None, d)]
    assert result(corpus_pipeline.keep_one_of_near_duplicates, rows) == sorted([(1, a), (1, b), (2, c), (None, d)], key=str)
    rows = [(1, f"{a} {item}"), (1, b), (None, f"{c} {item}"), (None, d)]
    assert result(corpus_pipeline.drop_benchmark_leaks, rows) == sorted([(1, b), (None, d)], key=str)
