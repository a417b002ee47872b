import itertools
import random

import numpy as np
import pytest

from churnwise.llm import nearest, simhash
from churnwise.llm.components import connected_components


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_some_mask_leaves_out_any_few_bits(radius):
    masks = simhash.covering_masks(radius)
    for bits in itertools.combinations(range(0, 64, 1 if radius < 3 else 3), radius):
        assert any(not any(m >> b & 1 for b in bits) for m in masks)


def plain_groups(items, linked):
    """Smallest reachable item for each, by repeated relabelling."""
    label = {i: i for i in items}
    while True:
        new = {i: min([label[i], *(label[j] for j in items if linked(i, j))]) for i in items}
        if new == label:
            return label
        label = new


@pytest.mark.parametrize("radius", [1, 2])
def test_links_connect_all_close_fingerprints(spark, radius):
    pick = random.Random(radius)
    prints = [pick.getrandbits(64) for _ in range(15)]
    for _ in range(120):
        x = pick.choice(prints)
        for b in pick.sample(range(64), pick.randint(1, 4)):
            x ^= 1 << b
        prints.append(x)
    prints = sorted(set(prints))
    nodes = spark.createDataFrame([(i, simhash._signed(x)) for i, x in enumerate(prints)], "node long, fingerprint long")
    got = {i: i for i in range(len(prints))} | {
        r.node: r.component for r in connected_components(simhash.fingerprint_links(nodes, radius)).collect()}
    assert got == plain_groups(range(len(prints)), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= radius)


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (3, 2), (200, 150)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)} | {200: 150, 150: 150}


def test_near_duplicates_of_odd_rows(spark):
    long = " ".join(f"word{i}" for i in range(400))
    rows = [(5, long), (3, long.upper() + "\n"), (8, "other text here"), (9, None), (7, "  "), (None, long), (8, "other text here")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, fingerprint string")
    got = sorted(((r.doc_id, r.component_id, r.fingerprint) for r in simhash.near_duplicates(docs).collect()), key=str)
    assert [(a, b) for a, b, _ in got] == sorted([(3, 3), (5, 3), (7, 7), (8, 8), (8, 8), (9, 7), (None, 3)], key=lambda x: str((*x, "")))
    assert {f for a, _, f in got if a in (7, 9)} == {"0" * 16}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_nearest_neighbours_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest, "CELL_VECTORS", 150)  # several cells
    pick = np.random.default_rng(3)
    centres = pick.standard_normal((12, 24)) * 2
    points = (centres[pick.integers(0, 12, 900)] + pick.standard_normal((900, 24))).astype("f4").astype("f8")
    points[:200] = points[0]  # one vector holds a good part of all rows
    rows = [(i, v.tolist(), 0.0) for i, v in enumerate(points)] + [
        (900, None, 0.0), (901, [0.0] * 24, 0.0), (902, [float("nan")] * 24, 0.0), (903, [1.0, None], 0.0), (904, [1.0, 2.0], 0.0)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score double")
    found = nearest.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0 OR vec_id > 899")).toPandas()
    assert sorted(found["query_id"].unique()) == list(range(0, 900, 50))
    hits = 0
    for q, own in found.groupby("query_id"):
        distance = np.sqrt(((points - points[q]) ** 2).sum(1))
        distance[q] = np.inf
        best = np.lexsort((np.arange(900), distance))[:10]
        own = own.sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 11)) and np.allclose(own["score"], distance[own["vec_id"]])
        assert own["score"].is_monotonic_increasing
        if q < 200:
            assert own["vec_id"].tolist() == best.tolist()  # ties go to the smaller ids
        hits += len(set(best) & set(own["vec_id"]))
    assert hits >= 0.9 * 10 * found["query_id"].nunique()
    assert nearest.nearest_neighbours(vectors.limit(0), vectors).count() == 0


def test_queries_go_to_few_cells_however_many_there_are(spark, monkeypatch):
    monkeypatch.setattr(nearest, "CELL_VECTORS", 100)
    pick = np.random.default_rng(5)
    asked = []
    for groups in (20, 200):  # ten times the vectors, in groups as large as before
        points = np.repeat(pick.standard_normal((groups, 16)) * 20, 50, axis=0) + pick.standard_normal((groups * 50, 16)) * 0.1
        vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(points)], "vec_id long, embedding array<double>")
        routes = nearest._routes(nearest._valid(vectors))[16]
        assert routes.counts.sum() == len(points) and len(routes.counts) >= groups * 50 // 100
        reach = []
        for q in range(0, len(points), 25):
            bound = np.sort(((points - points[q]) ** 2).sum(1))[10]
            reach.append(len(routes.within(points[q] @ nearest._projection(16), bound * nearest.chi_square_quantile(0.99))))
        asked.append(np.mean(reach))
    assert asked[1] <= 1.5 * asked[0] and asked[1] < 4


def test_fingerprint_bit_by_bit():
    import xxhash

    text = "Ärger A b\tC  d É\n a B c"
    words = ["Ärger", "a", "b", "c", "d", "É", "a", "b", "c"]  # only A-Z changes case
    hashes = [xxhash.xxh64(" ".join(words[i:i + 3]).encode(), seed=42).intdigest() for i in range(7)]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 3.5)
    assert simhash.fingerprint(text.encode(), 3) == simhash._signed(expected)
    assert simhash.fingerprint(b"One two", 3) == simhash._signed(xxhash.xxh64(b"one two", seed=42).intdigest())
