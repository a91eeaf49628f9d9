"""Personal data against plain patterns. All names, numbers and addresses are made up for the test."""

import random
import re

from ledgerlens.llm.personal_data import KINDS, find_personal_data, span_text
from ledgerlens.sources.workdir import shared_root
from pyspark.sql import functions as F

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    twice = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d // 10 + d % 10 for d in twice) % 10 == 0


def plain(text):
    out = []
    for place, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "ip" and any(int(p) > 255 for p in m[0].split(".")):
                continue
            if kind == "card" and not (14 <= len(digits) <= 19 and luhn(digits)):
                continue
            if kind == "phone" and not 10 <= len(digits) <= 15:
                continue
            out.append((m.start(), place, m.end(), kind))
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(out))


def found_in(spark, texts):
    shared_root(spark)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    return {r.doc_id: (r.base, r.spans) for r in find_personal_data(docs).select("doc_id", span_text(F.col("base")).alias("base"), span_text(F.col("spans")).alias("spans")).collect()}


def test_forms(spark):
    rng = random.Random(5)
    parts = ["a.b@c-d.example", "@", ".", "x_y%", "+1 (017) 555-7713", "4111 1111 1111 1111", "4111-1111-1111-1112", "10.0.0.255", "1.2.3.4.5.6.7.8", "300.1.1.1", "007.000.1.2", "+", "-", " ", "é", "日本", "\U0001f600", "12", "\n", "a@b.c_x@d.e.", "+12 34"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 12))) for _ in range(400)]
    texts += [None, "", "x" * 3000, "7" * 3000, "a@" * 2000, "1." * 2001, " 4111 1111 1111 1111 ," * 700, "+1" + "(" * 3000, "é " * 3000 + "a@b.cd"]
    found = found_in(spark, texts)
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        assert found[k][0] == plain(text), text and text[:200]


def test_long_runs(spark):
    """Of these, plain patterns would try every part again from each character."""
    found = found_in(spark, ["x" * 500_000, "7" * 500_000, "1." * 100_001, "a" * 300_000 + "@b.cd"])
    assert found[0] == found[1] == ("", "") and found[2][0].count("ip") == 25_000 and found[3][0] == "email:0:300005"


def test_surroundings_tell_other_identifiers(spark):
    said = [f"Write soon. My phone number is +1 (300) 555-01{k:02} these days." for k in range(20)]
    other = ["Her phone number is 555-0199, or so.", "The invoice number was 555-0198.", "We moved in 20202020, number is unknown.", "number is"]
    clean = [f"The total sum was 10{k}2311 in May." for k in range(30)]
    found = found_in(spark, said + other + clean)
    start = other[0].index("555")
    assert found[20] == ("", f"phone:{start}:{start + 8}")
    assert all(found[k][0] == found[k][1] != "" for k in range(20))
    assert all(found[k] == ("", "") for k in range(21, len(found)))


def test_repeated_rows_and_clashing_names(spark):
    shared_root(spark)
    docs = spark.createDataFrame([(None, "a@b.cd", "x"), (None, "a@b.cd", "x"), (1, None, None)], "doc_id bigint, text string, kind string")
    assert sorted(len(r.spans) for r in find_personal_data(docs).collect()) == [0, 1, 1]
    assert find_personal_data(docs.limit(0)).count() == 0
    assert list(KINDS) == list(PLAIN)
