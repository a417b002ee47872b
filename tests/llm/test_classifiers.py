import random

from churnwise.llm import language, quality, url_filter


def test_language_of_known_and_unseen_words(spark):
    pick = random.Random(1)
    words = {"aa": ["abana", "banab", "nabba", "anna"], "zz": ["zixo", "oxizi", "xizzo", "ozix"]}
    rows = [(i, " ".join(pick.choices(words[lang], k=20)), lang) for i in range(60) for lang in words]
    labelled = spark.createDataFrame([*rows, (900, None, "aa"), (901, "abana", None)], "doc_id long, text string, lang string")
    model = language.train_language_model(labelled)
    docs = spark.createDataFrame(
        [(1, "Abana, anna!", 0), (2, "xizixo", 0), (3, None, 0), (4, "123 !?", 0), (5, "", 0), (None, "zixo " * 20000, 0), (1, "nabana", 0)],
        "doc_id long, text string, score int")
    got = [(r.doc_id, r.lang_pred, r.score) for r in language.identify_language(docs, model).collect()]
    assert [x[:2] for x in got] == [(1, "aa"), (2, "zz"), (3, "und"), (4, "und"), (5, "und"), (None, "zz"), (1, "aa")]
    assert all(0 <= s <= 1 for *_, s in got)
    untrained = language.train_language_model(labelled.limit(0))
    assert {r.lang_pred for r in language.identify_language(docs, untrained).collect()} == {"und"}


def test_language_held_out_accuracy(spark, sf001):
    got = language.document_languages(spark, sf001).where("held_out").join(
        spark.read.parquet(f"{sf001}/documents.parquet").where("lang IS NOT NULL"), "doc_id")
    assert got.where("lang_pred = lang").count() >= 0.97 * got.count() > 0


def test_quality_separates_noise(spark):
    pick = random.Random(2)
    words = [f"w{i}" for i in range(40)]
    text = lambda bad: " ".join(w + ("***" if bad and pick.random() < 0.5 else "") for w in pick.choices(words, k=30))
    rows = [(i, text(i % 4 == 0), int(i % 4 != 0)) for i in range(400)]
    labelled = spark.createDataFrame([*rows, (900, "w1", None), (901, None, 1)], "doc_id long, text string, quality int")
    model = quality.train_quality_model(labelled)
    tests = [(i, text(i % 2 == 0), 0) for i in range(60)] + [(None, None, 0), (99, "", 0)]
    got = quality.score_quality(spark.createDataFrame(tests, "doc_id long, text string, score int"), model).collect()
    assert sum((r.score >= 0.5) == (i % 2 == 1) for i, r in enumerate(got[:60])) >= 57
    assert got[60].score == got[61].score and all(0 <= r.score <= 1 for r in got)
    one_class = quality.train_quality_model(labelled.where("quality = 1"))
    assert one_class.score("anything") > 0.5
    assert quality.train_quality_model(labelled.limit(0)).score("anything") == 0.5


def test_rules_and_links_between_hosts(spark):
    link = lambda *urls: "".join(f'<a href="{u}">x</a>' for u in urls)
    rows = [
        (1, "http://A.bad.net/x?y", link("/own")), (2, "https://example.net/en/1", ""), (3, "http://farm.com/", link("http://a.bad.net/", "//a.bad.net/2")),
        (4, "http://fan.com", link("http://good.org/")), (5, "http://good.org/fr/a#b", link("https://friend.com/p")), (6, "http://friend.com/p", link("http://a.bad.net")),
        (7, None, None), (8, "no scheme", link("http://a.bad.net/")), (9, "http://notbad.netx/a", None), (9, "http://notbad.netx/a", None),
    ]
    pages = spark.createDataFrame([(*r, "z") for r in rows], "page_id long, url string, html string, host string")
    rules = {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow"}
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.filter_urls(pages, rules).collect()}
    assert got == {
        1: ("a.bad.net", "/x", "net/", "block"), 2: ("example.net", "/en/1", "example.net/en/", "allow"),
        3: ("farm.com", "/", None, "block"),  # all its links lead to a blocked host
        4: ("fan.com", "", None, "allow"), 5: ("good.org", "/fr/a", "org/fr/", "allow"),
        6: ("friend.com", "/p", None, "allow"),  # links to the same bad host, but a trusted one vouches for it
        7: ("", "", None, "allow"), 8: ("", "", None, "allow"), 9: ("notbad.netx", "/a", None, "allow"),
    }
    assert url_filter.filter_urls(pages, rules).count() == 10
    assert url_filter.filter_urls(pages.limit(0), rules).count() == 0
