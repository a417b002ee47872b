import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from churnwise.llm import count_filter, phrases


def expected(rows, least, longest, absorb, top):
    found, sizes = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for n in range(1, longest + 1):
                found[lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    result = []
    for lang, f in found.items():
        often = [p for p in f if len(p) > 1 and f[p] >= least]
        inside = {p[i:j] for p in often for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and 100 * f[p] >= absorb * f[p[i:j]]}
        scored = []
        for p in set(often) - inside:
            cut = min((1000 * f[p] * sizes[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            k = cut[1]
            scored.append((-cut[0], -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        result += [(lang, i, p.decode(), -a, l, r, sizes[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(result)


@pytest.mark.parametrize("shard_words,block_words,absorb", [(4_000_000, 1_000_000, 100), (300, 200, 60)])
def test_equals_counting_every_phrase(spark, monkeypatch, shard_words, block_words, absorb):
    monkeypatch.setattr(phrases, "BLOCK_WORDS", block_words)
    monkeypatch.setattr(phrases, "SHARD_WORDS", shard_words)
    monkeypatch.setattr(phrases, "_CHUNK", 50)
    pick = random.Random(5)
    words = ["a", "B", "b", "été", "ÉTÉ", "c\x1cd", "x" * 40, " ", "d", "e"]
    text = lambda n: "".join(pick.choice(words) + pick.choice([" ", " ", " ", "\t", "  ", ". ", ",", "\n", "\r"]) for _ in range(n))
    rows = [(pick.choice(["en", "fr", None, "und"]), text(pick.randrange(60))) for _ in range(150)]
    rows += [("en", None), ("en", ""), ("fr", " .,\t"), ("en", "a b d e a b d e " * 400)] + rows[:20]
    docs = spark.createDataFrame([(i, *r, i) for i, r in enumerate(rows)], "doc_id long, lang string, text string, shard long")
    got = phrases.collocations(docs, least=8, absorb_percent=absorb, top=40)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == expected(rows, 8, 5, absorb, 40)
    assert phrases.collocations(docs.limit(0)).count() == 0


@pytest.mark.parametrize("bits,block_bits", [(1, 0), (7, 3), (20, 0), (32, 0), (37, 12), (40, 20)])
def test_filters_give_back_all_pairs(bits, block_bits):
    pick = np.random.default_rng(bits)
    first, second = (pick.integers(0, 1 << bits, 500, dtype="u8") for _ in range(2))
    block, keys = count_filter.split_key(*count_filter.permute(first, second, bits), bits, block_bits)
    seen = set()
    for b in np.unique(block):
        own, counts, _ = count_filter.merge_counts(keys[block == b], pick.choice([1, 2, 254, 255, 10**12], (block == b).sum()))
        packed = count_filter.pack_counts(own, counts, 2 * bits - block_bits)
        again = count_filter.unpack_counts(packed)
        assert (again[0] == own).all() and (again[1] == counts).all()
        seen |= set(zip(*(x.tolist() for x in count_filter.unpermute(
            *count_filter.join_key(int(b), own, bits, block_bits), bits))))
    assert seen == set(zip(first.tolist(), second.tolist()))
