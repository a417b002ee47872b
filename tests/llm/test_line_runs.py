import random

import pytest

from churnwise.llm.line_runs import remove_repeated_runs

SCHEMA = "doc_id long, text string"


def expected(docs, min_words):
    """Brute force: try every run of every document against everything before it."""
    lines = {d: [x.strip() for x in t.split("\n")] for d, t in docs}
    gone = {d: set() for d in lines}
    for d, own in lines.items():
        for a in range(len(own)):
            for b in range(a + 1, len(own) + 1):
                run = own[a:b]
                if sum(len(x.split(" ")) for x in run) < min_words:
                    continue
                if any(other[i:i + b - a] == run for e, other in lines.items() if e <= d
                       for i in range(len(other)) if (e, i) < (d, a)):
                    gone[d] |= set(range(a, b))
    return {d: "\n".join(x for i, x in enumerate(t.split("\n")) if i not in gone[d]) for d, t in docs}


@pytest.mark.parametrize("seed", [1, 2])
def test_same_as_trying_every_run(spark, seed):
    pick = random.Random(seed)
    pool = ["a", "b b", "c c c", "d", "e e e e", "f f"]
    docs = [(i, "\n".join(pick.choice(pool) for _ in range(pick.randint(1, 9)))) for i in range(14)]
    got = {r.doc_id: r.text for r in remove_repeated_runs(spark.createDataFrame(docs, SCHEMA), 6).collect()}
    assert got == expected(docs, 6)


def test_odd_rows(spark):
    passage = " ".join(f"w{i}" for i in range(60))
    rows = [
        (1, "first\n" + passage + "\n\nlast", 0), (2, passage, 0), (3, None, 1), (4, "", 1), (None, " " + passage + "\r\nown", 1),
        (5, "short\nshort\nshort", 1), (5, "short\nshort\nshort", 1),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lines int")
    got = sorted(((r.doc_id, r.text, r.removed_lines) for r in remove_repeated_runs(docs).collect()), key=str)
    assert got == sorted([
        # A null id comes before all others, so that copy is the first one.
        (None, " " + passage + "\r\nown", 0), (1, "first\nlast", 1), (2, "", 1), (3, None, 0), (4, "", 0),
        (5, "short\nshort\nshort", 0), (5, "short\nshort\nshort", 0),
    ], key=str)
    assert remove_repeated_runs(docs.limit(0)).count() == 0
