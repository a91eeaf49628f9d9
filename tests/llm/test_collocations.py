"""Phrase counts and scores against plain counting, on texts made up for the test."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ledgerlens.llm.collocations import Summary, _count_survivors, find_collocations, frequent_phrases
from ledgerlens.sources.workdir import shared_root


def rows_for_test(seed=3):
    rng = random.Random(seed)
    vocabulary = ["New", "york", "city", "of", "the", "é", "日本", "a" * 300, "x\x00y", "'s"]
    texts = []
    for k in range(120):
        parts = []
        for _ in range(rng.randint(0, 60)):
            parts.append(rng.choice(vocabulary) if rng.random() < 0.7 else "New York City hall")
            parts.append(rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n", "\x0b"]))
        texts.append((k, "".join(parts), rng.choice(["en", "de", None, "und"]), "clash"))
    return [*texts, texts[0], (None, texts[1][1], "en", "clash"), (900, None, "en", None), (901, "", "fr", None), (902, "one two", "fr", None)]


def plain(rows, threshold, most, longest=5):
    counts, totals = {}, Counter()
    for _, text, lang, _ in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            w = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(w)
            own.update(tuple(w[i : i + k]) for k in range(1, longest + 1) for i in range(len(w) - k + 1))
    out = []
    for lang, f in counts.items():
        n, found = totals[lang], []
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= threshold}
        for p, a in frequent.items():
            if any(len(q) > len(p) and b >= a and any(q[i : i + len(p)] == p for i in range(len(q))) for q, b in frequent.items()):
                continue
            score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, n, -s) for rank, (s, a, p, left, right) in enumerate(sorted(found)[:most], 1)]
    return sorted(out)


@pytest.mark.parametrize(("threshold", "most", "filter_bits"), [(20, 2000, 28), (3, 25, 12)])
def test_same_as_plain_counting(spark, threshold, most, filter_bits):
    shared_root(spark)
    rows = rows_for_test()
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, phrase string").repartition(5)
    found = find_collocations(docs, most, threshold, filter_bits=filter_bits)
    want = plain(rows, threshold, most)
    assert want and sorted(map(tuple, found.collect())) == want


def test_no_phrases(spark):
    shared_root(spark)
    docs = spark.createDataFrame([(1, "one two one two", "en"), (2, None, None)], "doc_id bigint, text string, lang string")
    assert find_collocations(docs).count() == 0
    assert find_collocations(docs.limit(0)).count() == 0
    assert [tuple(r) for r in frequent_phrases(docs, 2)[0].orderBy("phrase").collect()] == [("en", "one", 1, 2), ("en", "one two", 2, 2), ("en", "two", 1, 2)]


def test_summary_keeps_every_frequent_key():
    rng = np.random.default_rng(1)
    stream = np.concatenate((rng.integers(100, 40_000, 60_000), np.repeat(np.arange(20), 50))).astype(np.uint32)
    rng.shuffle(stream)
    for capacity in (2 * len(stream) // 50, 10):  # the second one is too small for the stream
        summary = Summary(50, capacity)
        for part in np.array_split(stream, 90):
            summary.add(*np.unique(part, return_counts=True))
        assert set(range(20)) <= set(summary.frequent().tolist())
        assert summary.error < 50
    assert len(Summary(50, 10).frequent()) == 0


def test_a_task_hands_on_each_phrase_once():
    texts = pa.record_batch([["en"] * 40, [7] * 40, ["New york  city. new York\tcity"] * 40], ["lang", "lang_hash", "text"])
    everything = np.full((16 << 12) // 8, 255, np.uint8)

    def counted(held):
        batches = _count_survivors(iter([texts.slice(k, 4) for k in range(0, 40, 4)]), everything, 4, 1 << 12, 3, held)
        return [tuple(r.values()) for b in batches for r in b.to_pylist()]

    want = {("en", " ".join(p), len(p)): 80 for p in (["new"], ["york"], ["city"], ["new", "york"], ["york", "city"], ["new", "york", "city"])}
    once = counted(1000)
    assert len(once) == len(want) and {r[:3]: r[3] for r in once} == want
    # With room for fewer phrases they come several times, and their counts still add up.
    sums = Counter()
    for *phrase, n in counted(3):
        sums[tuple(phrase)] += n
    assert sums == want
