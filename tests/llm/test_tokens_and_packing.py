import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as some
from tokenizers import Tokenizer

from churnwise.llm import packing, sequence_files
from churnwise.llm.tokens import TokenEncoder, tokenizer_file

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
ENCODERS = {}
TOKENIZERS = {}


def encoder(name):
    if name not in ENCODERS:
        with open(tokenizer_file(name), encoding="utf-8") as f:
            ENCODERS[name] = TokenEncoder(f.read(), cache_words=50)
    return ENCODERS[name]


def plain(name, text):
    if name not in TOKENIZERS:
        TOKENIZERS[name] = Tokenizer.from_file(tokenizer_file(name))
    return TOKENIZERS[name].encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", FILES)
@settings(max_examples=300, deadline=None)
@given(text=some.lists(some.sampled_from([*"ab1é'ΣİI, .\n\t中", "\u0301", "<|endoftext|>", "  ", " the"]), max_size=30).map("".join))
def test_word_by_word_gives_the_ids_of_the_whole_text(name, text):
    assert np.frombuffer(encoder(name).encode(text), "<u4").tolist() == plain(name, text)


@pytest.fixture(scope="module")
def docs(spark):
    pick = random.Random(8)
    text = lambda n: " ".join(pick.choices(["the", "quick", "#", "fox's", "Straße", "123"], k=n))
    texts = {9: text(5), 1: None, 4: "", 7: text(900), 2: text(30), 3: text(30), 5: text(63), None: "null id"}
    return texts, spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, start int")


def test_sequence_files_return_every_document(spark, docs, scratch):
    texts, df = docs
    files = sequence_files.write_sequences(df, f"{scratch}/out", length=64)
    got = {r.doc_id: r for r in sequence_files.read_documents(files).collect()}
    start = 0
    for i in [None, 1, 2, 3, 4, 5, 7, 9]:
        ids = np.array([*plain(FILES[0], texts[i]), 2], "<u4")
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert sequence_files.write_sequences(df.limit(0), f"{scratch}/empty").count() == 0


def test_sequences_are_views_of_the_file(spark, docs, scratch):
    texts, df = docs
    row = sequence_files.write_sequences(df.where("doc_id = 7"), f"{scratch}/out", length=64).first()
    opened = sequence_files.SequenceFile(row.file)
    expected = [*plain(FILES[0], texts[7]), 2]
    ids, mask = opened[1]
    assert ids.tolist() == expected[64:128] and mask.all() and not ids.flags.owndata
    ids, mask = opened[len(expected) // 64]
    assert mask.sum() == len(expected) % 64 and ids[mask].tolist() == expected[-(len(expected) % 64):]
    with pytest.raises(IndexError):
        opened[len(expected) // 64 + 1]


def test_packing_places_every_piece_without_gaps(spark, docs):
    texts, df = docs
    rows = packing.pack_documents(df, length=64).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for i, text in texts.items():
        ids = np.array([*plain(FILES[1], text), 0], "<u4")
        pieces = sorted(by_doc[i], key=lambda r: r.piece)
        assert [(r.piece, r.start, r.length) for r in pieces] == [
            (k, s, min(64, len(ids) - s)) for k, s in enumerate(range(0, len(ids), 64))]
        assert [r.ids_crc32 for r in pieces] == [zlib.crc32(ids[r.start:r.start + r.length].tobytes()) for r in pieces]
    for parts in by_sequence.values():
        at = 0
        for r in sorted(parts, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 64
    assert packing.pack_documents(df.limit(0)).count() == 0


def test_sequences_hold_the_ids_of_their_pieces(spark, docs):
    from churnwise.llm.storage import stored

    pieces = stored(packing.document_pieces(docs[1], length=64, with_ids=True), "pieces")
    packed = packing.pack_pieces(pieces, 64).persist()
    got = {r.sequence_id: r for r in packing.sequences(packed).collect()}
    for r in packed.collect():
        assert got[r.sequence_id].input_ids[r.offset:r.offset + r.length] == np.frombuffer(r.ids, "<u4").tolist()


def test_exchanges_save_sequences():
    # Best fit needs three here; moving 4 and 3+3 between them needs two.
    assert len(packing.pack_sizes([6, 5, 5, 4, 3, 3, 2, 2], 15)) == 2
    pick = random.Random(1)
    for _ in range(50):
        sizes = [pick.randint(1, 50) for _ in range(pick.randint(0, 60))]
        bins = packing.pack_sizes(sizes, 50)
        assert sorted(x for b in bins for x in b) == sorted(sizes) and all(sum(b) <= 50 for b in bins)
        assert len(bins) <= len(packing._best_fit(sizes, 50)[0])
