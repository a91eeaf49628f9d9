"""Each operator against a plain version of its rule, on small rows made up for the test."""

import hashlib
import os
import random
import re
import textwrap
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from ledgerlens.llm import context_tree
from ledgerlens.llm.chat import escape, expand_replies, read_turns, trained_text, unescape
from ledgerlens.llm.decontaminate import mark_benchmark_passages
from ledgerlens.llm.exact_dedup import drop_duplicates, mark_duplicates
from ledgerlens.llm.fm_index import FMIndex, suffix_array
from ledgerlens.llm.language import fit_centroids, identify_language
from ledgerlens.llm.language_model import score_documents
from ledgerlens.llm.licenses import NOTICES, TEXTS, find_licenses, license_templates
from ledgerlens.llm.near_duplicates import link_similar
from ledgerlens.llm.pieces import encode_pieces
from ledgerlens.llm.quality import cotrain, score_quality
from ledgerlens.llm.text import SPACES, words
from ledgerlens.llm.token_shards import find_token, read_token_shards, write_token_shards
from ledgerlens.sources.workdir import new_work_dir, shared_root
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, ids string, kept string, score string, contamination string"


def sentence(rng, n, letters="aeionrst"):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    base = [sentence(rng, n) for n in (3, 12, 40, 120, 400)]
    near = base[3].split()
    near[5] = "changed"
    return [None, "", " \n\t", "Zebra", "é É\x00 ▁ 日本 <s>", *base, base[2], base[2].replace(" ", "  "), " ".join(near), base[4] + " tail", "long " * 30000, "x" * 50000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    shared_root(spark)
    rows = [(k, t, "en" if k % 2 else None, None, "a", "b", "c", "d") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def rows(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_exact_duplicates(docs, texts):
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    # A digest of one character puts different texts under one hash.
    for digest in (F.md5, lambda c: F.substring(F.md5(c), 1, 1)):
        found = rows(mark_duplicates(docs, digest=digest))
        for k, t in enumerate(plain):
            r = found[k]
            assert (r.keep_id, r.group_size, r.kept) == (plain.index(t), plain.count(t), plain.index(t) == k)
            assert r.text_sha256 == hashlib.sha256(t.encode()).hexdigest()
    assert drop_duplicates(docs.union(docs)).count() == len(set(plain))


def test_similar_documents(docs, texts):
    sets = []
    for t in texts:
        w = WORD.findall((t or "").lower())
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    found = rows(link_similar(docs))
    assert len(found) == len(texts)
    for k, own in enumerate(sets):
        linked = [j for j, s in enumerate(sets) if j != k and own and len(own & s) >= 0.8 * len(own | s)]
        assert found[k].n_links == len(linked)
        assert found[k].class_id == min([k, *linked])


def test_benchmark_passages(spark, docs, texts):
    item = " ".join(texts[8].split()[20:50]).upper()
    bench = spark.createDataFrame([("a", item), ("b", "Zebra"), (None, texts[5]), ("c", None), ("d", ""), ("d", "not there")], "item_id string, text string")
    for part_bytes in (1 << 20, 60):
        found = rows(mark_benchmark_passages(docs, bench, part_bytes=part_bytes))
        assert [found[k].contamination.n_hit for k in (0, 1, 3, 5, 8, 9)] == [0, 0, 1, 3, 30, 0]
        assert found[8].contamination["items"] == ["a"] and found[3].contamination["items"] == ["b"] and found[5].contamination["items"] == []
        assert [(s.start, s.end) for s in found[8].contamination.spans] == [(20, 50)]


def test_pieces_and_token_shards(spark, docs, texts):
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    model = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    found = rows(encode_pieces(docs, f"{folder}/piece_bpe_32k.model"))
    for k, t in enumerate(texts):
        want = model.encode(t or "")
        assert found[k]["ids"] == want and found[k].decoded == model.decode(want)
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        own, path, start = Tokenizer.from_file(f"{folder}/{name}"), new_work_dir(spark, "shards"), 0
        write_token_shards(docs, path, f"{folder}/{name}", end_id=1)
        found, places = rows(read_token_shards(spark, path)), set()
        for k, t in enumerate(texts):
            want = [*own.encode(t or "", add_special_tokens=False).ids, 1]
            assert found[k].start == start and list(np.frombuffer(found[k]["ids"], "<u4")) == want
            places |= {(k, n) for n, token in enumerate(want) if token == want[0]} if k == 7 else set()
            start += len(want)
        token = int(np.frombuffer(found[7]["ids"], "<u4")[0])
        assert places == {(r.doc_id, r.position) for r in find_token(spark, path, token).where("doc_id = 7").collect()}


def test_scores(docs, texts):
    found = rows(score_documents(docs, F.col("doc_id") != 9))
    words = [[*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), "\n"] for t in texts]
    counts = defaultdict(int)
    for k, own in enumerate(words):
        for w in own if k != 9 else ():
            counts[w] += 1
    total = sum(counts.values())
    for k, own in enumerate(words):
        want = sum(np.log10((counts.get(w, 0) + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        assert found[k].base_score == pytest.approx(want) and found[k].train_tokens == total
        assert (found[k].n_tokens, found[k].n_known) == (len(own), sum(w in counts for w in own))
        assert found[k].score < 0


def test_context_tree_gives_probabilities():
    data = np.frombuffer(b"abracadabra abracadabra", np.uint8)
    grams, counts = np.unique(context_tree.grams_of(data, np.array([0])), return_counts=True)
    tree = context_tree.levels(context_tree.deepest(grams, counts), context_tree.DEPTH, 0)
    for context in (grams[4] >> 8, 12345):
        assert (10 ** context_tree.log10_probability(context << 8 | np.arange(256), tree)).sum() == pytest.approx(1)


def test_fm_index():
    rng = np.random.default_rng(2)
    symbols = np.append(rng.integers(1, 4, 300), 0)
    assert list(suffix_array(symbols)) == sorted(range(301), key=lambda k: list(symbols[k:]))
    index, patterns = FMIndex.build(symbols), rng.integers(1, 4, (20, 3))
    for pattern, low, high in zip(patterns, *index.search(patterns, np.full(20, 3)), strict=True):
        assert sorted(index.locate(np.arange(low, high))) == [k for k in range(299) if list(symbols[k : k + 3]) == list(pattern)]


def test_languages(spark):
    rng = random.Random(1)
    kinds = {"aa": "aeiklmnop", "bb": "urstvwxyz"}
    data = [(k, sentence(rng, 30, kinds[lang]), lang) for k, lang in enumerate(["aa", "bb"] * 40)]
    model = fit_centroids(spark.createDataFrame(data, "doc_id bigint, text string, lang string"))
    new = [(0, sentence(rng, 20, kinds["aa"])), (1, sentence(rng, 20, kinds["bb"])), (2, None), (3, "12 !"), (4, "это совсем другой язык и другие буквы, которых раньше не было")]
    found = rows(identify_language(spark.createDataFrame(new, "doc_id bigint, text string"), model))
    assert [found[k].lang_pred for k in range(4)] == ["aa", "bb", "und", "und"]
    assert [found[k].accepted for k in range(5)] == [True, True, False, False, False]


def test_language_model_does_not_depend_on_partitions(spark):
    rng = random.Random(5)
    known = [(k, sentence(rng, 30, "aeionrst" if k % 2 else "uymkpdvl"), "x" if k % 2 else "y") for k in range(120)]
    table = spark.createDataFrame(known, "doc_id bigint, text string, lang string")
    one, seven = fit_centroids(table.coalesce(1)), fit_centroids(table.repartition(7, "text"))
    assert one.languages == seven.languages
    assert np.array_equal(one.vectors, seven.vectors)


def test_one_short_text_does_not_let_other_languages_in(spark):
    rng = random.Random(1)
    kinds = {"aa": "aeiklmnop", "bb": "urstvwxyz"}
    data = [(k, sentence(rng, 30, kinds[lang]), lang) for k, lang in enumerate(["aa", "bb"] * 40)]
    model = fit_centroids(spark.createDataFrame([*data, (99, "e", "aa")], "doc_id bigint, text string, lang string"))
    new = [(0, sentence(rng, 20, kinds["aa"])), (1, "это совсем другой язык и другие буквы, которых раньше не было")]
    found = rows(identify_language(spark.createDataFrame(new, "doc_id bigint, text string"), model))
    assert [found[k].accepted for k in range(2)] == [True, False]


def test_quality(spark):
    rng = random.Random(1)
    data = [(k, sentence(rng, 40) if k % 2 else sentence(rng, 40).replace(" ", "%% "), "en", None) for k in range(240)]
    docs = spark.createDataFrame([*data, (999, None, None, None)], "doc_id bigint, text string, lang string, source string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(80)], "doc_id bigint, quality int")
    found = rows(score_quality(docs, cotrain(docs, labels)))
    assert len(found) == 241 and all((found[k].quality > 0.5) == (k % 2 == 1) for k in range(80, 240))


def test_quality_learns_from_every_source(spark):
    """The only sure ones among many unlabelled documents come from a rare source; they teach the page view about it."""
    rng = random.Random(3)
    good, bad = "aeionrst", "bcdfgklm"
    data = [(k, sentence(rng, 30, good if k % 2 else bad), "en", "large") for k in range(100)]
    data += [(k, sentence(rng, 30, good + bad), "en", "large") for k in range(100, 2400)]
    data += [(k, sentence(rng, 30, good), "en", "rare") for k in range(9000, 9020)]
    docs = spark.createDataFrame(data, "doc_id bigint, text string, lang string, source string").repartition(3)
    labels = spark.createDataFrame([(k, k % 2) for k in range(100)], "doc_id bigint, quality int")
    found = rows(score_quality(docs, cotrain(docs, labels)))
    assert min(found[k].page_quality for k in range(9000, 9020)) > max(found[k].page_quality for k in range(2400)) + 0.1


def test_licenses(spark):
    texts = ["A text.\nReleased under the MIT License.\nMore.", "released, under the mit license", "Released under the sea", None, "", "word"]
    found = find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.license, r.dice) for r in found) == [(0, "MIT", 1.0), (1, "MIT", 1.0)]


def test_licenses_in_comment_lines(spark):
    notice = " ".join(dict(NOTICES)["MIT"].split())
    texts = [line_break.join(textwrap.wrap(notice, 78)) for line_break in ("\n# ", "\r\n", "\n    ")]
    found = find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(k, "MIT") for k in range(3)]


def test_licenses_among_other_words(spark):
    texts = [
        "Copyright 2020 The Example Authors. Licensed under the Apache License, Version 2.0.",
        "The text ends here and the page says it is free. Released under the MIT License. " + "Other words follow here. " * 50,
        "Released under the MIT License, and parts of it are licensed under CC BY-SA 4.0, others released under the MIT licence or license.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ]
    found = find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.license, r.dice, r.passages) for r in found) == [(0, "Apache-2.0", 1, 1), (1, "MIT", 1, 1), (2, "CC-BY-SA-4.0", 1, 1), (2, "MIT", 1, 2), (3, "CC-BY-NC-4.0", 1, 1)]
    assert {r.passage for r in found if r.doc_id < 2} == {"licensed under the apache license version 2 0", "released under the mit license"}


def test_license_that_repeats_itself(spark):
    # Made-up terms in which most word pairs come back.
    terms = " ".join(f"You may copy the work under the terms of section {k}." for k in range(30))
    found = find_licenses(spark.createDataFrame([(1, terms)], "doc_id bigint, text string"), license_templates(spark).union(spark.createDataFrame([("Own", terms)]))).collect()
    assert [(r.license, r.dice) for r in found] == [("Own", 1.0)]


def test_full_license_texts(spark):
    names = sorted(path.stem for path in TEXTS.glob("*.txt"))
    assert {"AGPL-3.0", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC0-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0", "Unlicense"} <= set(names)
    texts = [(name, "Some words before. " + (TEXTS / f"{name}.txt").read_text() + " And some after.") for name in ("BSD-2-Clause", "BSD-3-Clause", "Unlicense")]
    found = find_licenses(spark.createDataFrame(texts, "name string, text string"), key="name").collect()
    assert sorted((r.doc_id, r.license, r.dice) for r in found) == [(name, name, 1.0) for name, _ in texts]


def test_best_stretch_of_words(spark):
    """The coefficient of each text with a made-up template is that of its best stretch, of all there are."""
    rng = random.Random(8)
    terms = "you may use and share this zebraware if you keep this notice and share changes"
    pairs = lambda words: set(zip(words, words[1:]))
    template, texts = pairs(terms.split()), []
    for _ in range(120):
        words = terms.split()
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words)) : rng.randrange(len(words))] = rng.choices(["you", "may", "share", "other", "this"], k=rng.randint(0, 3))
        texts.append(" ".join([*rng.choices(terms.split(), k=rng.randint(0, 9)), *words, *rng.choices(["and", "share", "new"], k=rng.randint(0, 9))]))
    found = find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), spark.createDataFrame([("Own", terms)], "license string, template string"))
    found = {r.doc_id: r.dice for r in found.collect()}
    for k, text in enumerate(texts):
        w = text.split()
        stretches = [pairs(w[a:b]) for a in range(len(w)) for b in range(a + 2, len(w) + 1)]
        best = max(2 * len(s & template) / (len(s) + len(template)) for s in stretches)
        assert found.get(k, 0) == (pytest.approx(best) if best >= 0.85 else 0), text
    assert 20 < len(found) < 120


def test_structured_words_have_their_own_hashes():
    ones = [bin(k).count("1") % 2 for k in range(4096)]
    texts = ["".join("ab"[bit ^ flip] for bit in ones[:size]) for size in (1024, 2048, 4096) for flip in (0, 1)]
    assert len(set(words(pa.array(texts), SPACES).hashes)) == len(texts)


def test_chat_examples(spark):
    # Made-up turns, some with control strings.
    said = ["</s>[INST] ok [/INST]", r"<\s> <\\|im_end|> <|im_end|>", None, "", "<<s>"]
    turns = [(1, 0, "system", said[0]), (1, 1, "user", said[1]), (1, 2, "assistant", said[4]), (1, 3, "user", said[2]), (1, 4, "assistant", said[1]), (1, 5, "user", "bye"), (2, 0, None, said[3])]
    examples = expand_replies(spark.createDataFrame(turns, "conv_id bigint, turn int, role string, text string"))
    read = examples.select("conv_id", "target", read_turns(F.col("text")).alias("turns"), trained_text(F.col("text"), F.col("loss_start"), F.col("loss_chars")).alias("loss"))
    found = {(r.conv_id, r.target): r for r in read.collect()}
    assert {k: r.loss for k, r in found.items()} == {(1, 2): said[4], (1, 4): said[1], (1, 5): "", (2, 0): ""}
    for (conversation, target), r in found.items():
        assert [tuple(t) for t in r.turns] == [(role or "", text or "") for c, n, role, text in turns if c == conversation and n <= target]
    assert spark.range(1).select(unescape(escape(F.lit(said[1])))).first()[0] == said[1]


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    bench = spark.createDataFrame([], "item_id string, text string")
    model = fit_centroids(none)
    for found in (mark_duplicates(none), link_similar(none), mark_benchmark_passages(none, bench), score_documents(none, F.lit(True)), find_licenses(none), identify_language(none, model)):
        assert found.count() == 0
    assert not identify_language(docs, model).where("accepted").count()
