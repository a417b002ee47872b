import random
from collections import Counter

import pytest

from churnwise.llm import repeated_strings as rs
from churnwise.llm.suffix_order import common_prefix, sort_suffixes

SCHEMA = "doc_id long, text string"


def test_sorting_matches_plain_sort():
    pick = random.Random(3)
    for _ in range(300):
        strings = [bytes(pick.choice(b"ab") for _ in range(pick.choice([0, 3, 12, 30]))) for _ in range(pick.randint(1, 20))]
        strings += [s + b"a" for s in strings[:5]]
        order, shared = sort_suffixes(strings)
        assert sorted(order) == list(range(len(strings)))
        ordered = [strings[i] for i in order]
        assert ordered == sorted(strings)
        assert shared[1:] == [common_prefix(a, b) for a, b in zip(ordered, ordered[1:])]


def covered(texts, length):
    """Brute force: count every string of ``length`` bytes."""
    counts = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    kept = []
    for t in texts:
        gone = {j for i in range(len(t) - length + 1) if counts[t[i:i + length]] > 1 for j in range(i, i + length)}
        kept.append(bytes(b for i, b in enumerate(t) if i not in gone))
    return kept


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(5)
    word = lambda n: "".join(pick.choice("abcdé ") for _ in range(n))
    parts = [word(n) for n in (30, 39, 40, 41, 55, 70, 90, 150)]
    texts = ["".join(pick.choice(parts + [word(pick.randint(1, 60))]) for _ in range(pick.randint(1, 6))) for _ in range(60)]
    return texts + ["x" * 300, "ab" * 45, "ab" * 19, "", texts[0], parts[3]]


@pytest.mark.parametrize("most_sorted", [20_000, 2])
def test_same_bytes_as_counting_every_string(spark, texts, most_sorted):
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    got = {r.doc_id: r for r in rs.remove_repeated_strings(docs, 40, most_sorted).collect()}
    for i, kept in enumerate(covered([t.encode() for t in texts], 40)):
        assert bytes(got[i].kept) == kept
        assert got[i].n_bytes - len(kept) == sum(s.end - s.start for s in got[i].spans)


def test_odd_rows(spark):
    long = "".join(random.Random(1).choices("abcdefgh", k=500))
    rows = [(1, None, 0), (None, long, 1), (2, long, 2), (3, "own", 3), (3, "own", 3), (4, long[::-1], 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, at long")
    got = sorted(((r.doc_id, bytes(r.kept).decode(), len(r.spans)) for r in rs.remove_repeated_strings(docs).collect()), key=str)
    assert got == sorted([(1, "", 0), (None, "", 1), (2, "", 1), (3, "own", 0), (3, "own", 0), (4, long[::-1], 0)], key=str)
    assert rs.remove_repeated_strings(docs.limit(0)).count() == 0
