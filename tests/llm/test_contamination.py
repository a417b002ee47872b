import random

import numpy as np

from churnwise.llm import contamination as c


def plain_alignment(a, b):
    """The textbook table, cell by cell."""
    h = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a, 1):
        for j, y in enumerate(b, 1):
            h[i][j] = max(0, h[i - 1][j - 1] + (1 if x == y else -1), h[i - 1][j] - 1, h[i][j - 1] - 1)
    return max(map(max, h))


def test_alignment_equals_the_plain_table():
    pick = random.Random(2)
    for _ in range(200):
        a, b = ([pick.randint(1, 4) for _ in range(pick.randint(0, 12))] for _ in range(2))
        assert c.alignment_score(np.array(a, "i8"), np.array(b, "i8")) == plain_alignment(a, b)


def test_finds_copies_and_edited_copies(spark, monkeypatch):
    pick = random.Random(4)
    words = ["".join(pick.choices("abcdefghij", k=5)) for _ in range(3000)]
    text = lambda n: " ".join(pick.choices(words, k=n))
    item, other = text(40), text(40)
    edited = item.split(" ")
    edited[7], edited[20] = "changed", "too"
    del edited[30]
    docs = spark.createDataFrame([
        (1, text(200) + " " + item.upper() + ". " + text(90), 5), (2, text(50) + "\n" + " ".join(edited), 5), (3, text(300), 5),
        (4, None, 5), (5, "", 5), (None, item, 5), (6, " ".join(item.split(" ")[:12]) + " " + text(60), 5), (3, text(30), 5),
    ], "doc_id long, text string, item_id int")
    items = spark.createDataFrame(
        [(10, item), (11, other), (12, None), (13, ""), (14, "of the"), (15, item)], "item_id long, text string")
    expected = {(1, 10): 1.0, (1, 15): 1.0, (2, 10): 0.85, (2, 15): 0.85, (None, 10): 1.0, (None, 15): 1.0}
    find = lambda b: {(r.doc_id, r.item_id): round(r.score, 3) for r in c.benchmark_matches(docs, b).collect()}
    assert find(items) == expected
    monkeypatch.setattr(c, "BLOCK_ITEMS", 2)
    assert find(items) == expected
    assert find(items.limit(0)) == {}
    assert c.benchmark_matches(docs.limit(0), items).count() == 0


def test_finds_every_copy_that_scores_enough(monkeypatch):
    monkeypatch.setattr(c, "PART_WORDS", 50)
    pick = random.Random(8)
    words = [f"w{k}" for k in range(60)]
    items = [(k, " ".join(pick.choices(words, k=pick.randint(1, 30)))) for k in range(40)]
    found = 0
    for least in (0.3, 0.5, 0.8):
        index = c.Items(items, least)
        for _ in range(60):
            text = pick.choices(words, k=pick.randint(0, 120))
            for _, item in pick.sample(items, 2):  # made-up edits: words changed, dropped and added
                edits = pick.random() / 2
                for w in item.split(" "):
                    text += pick.choices([[w], [], ["new"], [w, "new"]], [1 - edits, edits / 3, edits / 3, edits / 3])[0]
                text += pick.choices(words, k=pick.randint(0, 60))
            encoded = index.encode(" ".join(text))
            scores = {k: (c.alignment_score(own, encoded), len(own)) for k, own in enumerate(index.words)}
            expected = {k: s / n for k, (s, n) in scores.items() if s >= max(3, least * n)}
            assert dict(index.matches(" ".join(text))) == expected
            found += len(expected)
    assert found > 100


def test_finds_copies_with_evenly_spread_edits(spark):
    pick = random.Random(9)
    item = [f"w{k}" for k in pick.sample(range(1000), 40)]
    # Made-up edits: every fifth word changed, and a word added after every second one.
    changed = ["new" if k % 5 == 4 else w for k, w in enumerate(item)]
    added = [x for k, w in enumerate(item) for x in ([w, "new"] if k % 2 and k < 39 else [w])]
    docs = spark.createDataFrame(
        [(1, " ".join(item)), (2, " ".join(changed)), (3, " ".join(added))], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    found = {r.doc_id: round(r.score, 3) for r in c.benchmark_matches(docs, items).collect()}
    assert found == {1: 1.0, 2: 0.625, 3: 0.525}
