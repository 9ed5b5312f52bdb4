"""Fingerprints and neighbours against plain string comparison."""

from __future__ import annotations

import hashlib
import os
import random

from evenkeel.llm.span_hashes import PrefixHashes, code_points, compare_with_next


def test_common_extensions_equal_plain_comparison():
    rng = random.Random(1)
    for _ in range(300):
        a, b = ("".join(rng.choices("aé", k=rng.randint(1, 30))) for _ in range(2))
        i, j = rng.randrange(len(a)), rng.randrange(len(b))
        want = len(os.path.commonprefix([a[i:], b[j:]]))
        assert PrefixHashes(code_points(a)).common_extension(i, PrefixHashes(code_points(b)), j) == want


def test_each_document_meets_the_next(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choices("abcdefé \n😀", k=rng.randint(0, 900))) for _ in range(60)] + [None, "", "x", "long text " * 9000]
    texts += texts[:3]
    rng.shuffle(texts)
    docs = spark.createDataFrame([(i * 3, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, first int").repartition(4)
    for range_bytes in (5000, 1 << 24):
        found = {r.doc_id: r for r in compare_with_next(docs, range_bytes).collect()}
        assert len(found) == len(texts)
        prints = {}
        for i, text in enumerate(texts):
            text, after = text or "", texts[(i + 1) % len(texts)] or ""
            n = len(text) // 4
            edited = text[: len(text) - n] + after[:n]
            r = found[i * 3]
            assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
            assert r.shared_start == len(os.path.commonprefix([text, edited]))
            assert prints.setdefault(text, r.fingerprint) == r.fingerprint
            assert prints.setdefault(edited, r.edited_fingerprint) == r.edited_fingerprint
            assert 0 <= r.near_next <= 1 and (len(text) < 200 or r.near_edited > 0.3)
        assert len(set(prints.values())) == len(prints)


def test_one_and_no_document(spark):
    docs = spark.createDataFrame([(5, "abcdefgh")], "doc_id long, text string")
    assert compare_with_next(docs).first().edited_sha256 == hashlib.sha256(b"abcdefab").hexdigest()
    assert compare_with_next(docs.limit(0)).count() == 0
