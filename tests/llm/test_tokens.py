"""Token ids, packing and the binary store against the tokenizers library and brute force."""

from __future__ import annotations

import random
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from evenkeel.llm.packing import pack, packed_sequences
from evenkeel.llm.perfect_hash import PerfectHash
from evenkeel.llm.token_store import read_tokens, write_tokens
from evenkeel.llm.tokens import Encoder, vocabulary_path
from evenkeel.session import new_run_dir

ODD = [None, "", " ", "  a  b\n c 's don't  ", "x́ ́y", "a  b 　 c\x1c d", "It's!'s 12 34th &&'ll", "ΑΣ! ΑΣ", "<|endoftext|> a<|endoftext|>",
       "\n\n  x", "naïve!!  café,…  é!x", "the\x85 x", "日本 語!!テ", "word " * 3000, "x" * 5000]


def direct(name):
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_equals_the_library(name):
    rng = random.Random(1)
    letters = "abé A's!,.\n\t 1 ́　-"
    texts = ODD + ["".join(rng.choices(letters, k=rng.randint(1, 60))) for _ in range(3000)]
    own = [np.frombuffer(ids, "<u4").tolist() for ids in Encoder(vocabulary_path(name)).encode(texts)]
    encode = direct(name)
    assert own == [encode(t) for t in texts]


def least_bins(lengths, capacity):
    """The fewest bins by trying every placement."""
    best = len(lengths)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(lengths):
            best = len(rooms)
            return
        for j, room in enumerate(rooms):
            if room >= lengths[i] and room not in rooms[:j]:
                place(i + 1, [*rooms[:j], room - lengths[i], *rooms[j + 1 :]])
        place(i + 1, [*rooms, capacity - lengths[i]])

    lengths = sorted(lengths, reverse=True)
    place(0, [])
    return best


def test_many_short_pieces_beside_large_ones():
    for lengths, least in (([2049] * 10 + [1] * 1500, 10), ([1366] * 10 + [1] * 1500, 5)):
        bins, offsets = pack(np.array(lengths), 4096)
        assert len(set(bins)) == least
        assert max(offsets + lengths) <= 4096


def test_packing_is_gapless_and_as_small_as_can_be():
    rng = random.Random(4)
    for _ in range(150):
        lengths = np.array([rng.randint(1, 40) for _ in range(rng.randint(1, 11))])
        bins, offsets = pack(lengths, 40)
        assert len(set(bins.tolist())) == least_bins(lengths.tolist(), 40)
        for b in set(bins.tolist()):
            own = sorted(zip(offsets[bins == b], lengths[bins == b], strict=True))
            assert [o for o, _ in own] == [0, *accumulate(n for _, n in own)][:-1]
            assert sum(n for _, n in own) <= 40


def test_packed_sequences_hold_every_piece(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(ODD * 3)], "doc_id long, text string, piece int")
    rows = packed_sequences(docs, vocabulary_path("word_bpe_49k.json"), capacity=512, group_pieces=20).collect()
    encode = direct("word_bpe_49k.json")
    for i, text in enumerate(ODD * 3):
        own = sorted((r.piece, r.start, r.length) for r in rows if r.doc_id == i)
        size = len(encode(text)) + 1
        assert own == [(p, p * 512, min(512, size - p * 512)) for p in range(-(-size // 512))]
    taken = sorted((r.sequence_id, r.offset, r.offset + r.length) for r in rows)
    for (s, _, end), (t, begin, _) in zip(taken, taken[1:], strict=False):
        assert begin == (end if s == t else 0)
    assert packed_sequences(docs.limit(0), vocabulary_path("word_bpe_49k.json")).count() == 0


def test_perfect_hash_is_minimal():
    keys = np.unique(np.random.default_rng(3).integers(0, 2**63, 30_000).astype(np.uint64))
    for some in (keys, keys[:1], keys[:0]):
        assert sorted(PerfectHash.of(some).slots(some)) == list(range(len(some)))


def test_store_returns_every_document(spark):
    rows = [(i * 7 - 20, t) for i, t in enumerate(ODD * 4)]
    docs = spark.createDataFrame([*rows, (None, "no key")], "doc_id long, text string").repartition(5)
    folder = new_run_dir(spark, "tokens")
    write_tokens(docs, folder, vocabulary_path("byte_bpe_50k.json"), 0, shard_bytes=20_000)
    asked = docs.union(spark.createDataFrame([(10**12, "unknown")], docs.schema))
    found = {r.doc_id: r for r in read_tokens(spark, folder, asked).collect()}
    encode, start = direct("byte_bpe_50k.json"), 0
    assert len(found) == len(rows)
    for i, text in sorted(rows):
        ids = [*encode(text), 0]
        assert (found[i].start, found[i].n_tokens, np.frombuffer(found[i].ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)


def test_store_of_odd_tables(spark):
    for rows, n in (([], 0), ([(1, "a"), (1, "a"), (1, "b c")], 3)):
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        folder = new_run_dir(spark, "tokens")
        write_tokens(docs, folder, vocabulary_path("byte_bpe_50k.json"), 0)
        assert read_tokens(spark, folder, docs).count() == n
