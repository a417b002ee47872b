import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from churnwise.llm import merkle


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(leaves, fanout):
    """The root, and of each leaf its siblings by level, left and right of it."""
    paths, members, level = [[] for _ in leaves], [[i] for i in range(len(leaves))], leaves
    while len(level) > 1:
        above, groups = [], []
        for at in range(0, len(level), fanout):
            run = level[at:at + fanout]
            for k, own in enumerate(members[at:at + fanout]):
                for i in own:
                    paths[i].append(("".join(run[:k]), "".join(run[k + 1:])))
            above.append(digest(*run))
            groups.append(sum(members[at:at + fanout], []))
        level, members = above, groups
    return level[0], paths


@pytest.mark.parametrize("fanout", [2, 3])
def test_equals_trees_built_one_by_one(spark, fanout):
    pick = random.Random(3)
    rows = [(i, pick.choice(["a", "a", "a", "é", "z", None]), pick.choice(["en", None]), pick.choice([3, None]),
             pick.choice([None, "", "x\ny", "ü" * 9, "long\n" * 5000])) for i in pick.sample(range(1000), 70)]
    rows += [(None, "a", None, None, None), (None, None, "en", 1, "p"), (5000, "alone", "de", 0, "q"), rows[0], rows[0]]
    docs = spark.createDataFrame(
        [(*r, "x", "y") for r in rows], "doc_id long, source string, lang string, n_chars int, text string, tree string, path string")
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    expected, subroots = [], []
    for name in names:
        ordered = sorted((r[0] is not None, r[0] or 0, leaf(*r)) for r in groups[name])
        subroot, paths = tree([x[2] for x in ordered], fanout)
        subroots.append(subroot)
        expected.append([(x[1] if x[0] else None, x[2], p) for x, p in zip(ordered, paths)])
    root, above = tree(subroots, fanout)
    flat = [(i, d, s, root, p + a) for s, a, own in zip(subroots, above, expected) for i, d, p in own]
    got = merkle.manifest(docs, keep=("doc_id",), fanout=fanout)
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "path"]
    plain = [(r.doc_id, r.leaf, r.subroot, r.root, [tuple(s) for s in r.path]) for r in got.collect()]
    assert sorted(plain, key=repr) == sorted(flat, key=repr)


def test_changed_texts_fail(spark):
    docs = spark.createDataFrame(
        [(i, f"s{i % 4}", "en", 3, None if i == 9 else f"{i}\nx", None if i == 9 else f"{i}{'' if i % 3 else chr(10)}x") for i in range(40)],
        "doc_id long, source string, lang string, n_chars int, text string, received string")
    got = merkle.verify_received(docs).collect()
    assert len(got) == 40 and all(r.verified == (r.doc_id % 3 == 0 or r.doc_id == 9) for r in got)
    assert len({r.root for r in got}) == 1 and len({r.subroot for r in got}) == 4
    one = merkle.verify_received(docs.limit(1)).first()  # alone in its group, so nothing is hashed above it
    assert one.leaf == one.subroot == one.root and one.proof_sha256 == hashlib.sha256(b"").hexdigest()
    assert merkle.verify_received(docs.limit(0)).count() == 0


def test_digest_tells_fields_apart(spark):
    row = spark.range(1).select(*[
        merkle.row_digest(*[F.lit(x).cast("string") for x in pair]).alias(str(i))
        for i, pair in enumerate([("ab", "c"), ("a", "bc"), (None, "-"), ("-", None), ("", None)])]).first()
    assert len(set(row)) == 5 and row[0] == leaf("ab", "c")
