"""Personal data in texts: what its form gives away, and what only its surroundings tell.

Emails, IP addresses, card and phone numbers are found by patterns. Then identifiers of
other forms are learned from them: words that mostly stand before phone numbers, say, speak
for other numbers that follow them. These speak for further surroundings, and so on
for some rounds over the graph of surroundings and values.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.shuffles import salted_join
from ledgerlens.operators.parse import computed_once

# Each matches as if it were tried from the left with the usual greedy repeats. Those before it that can't
# start a match are skipped at once, and nothing is tried again, so long runs of letters or digits cost no more than others.
KINDS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_NEEDS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
# Any other word with a digit or an at sign, unless a number goes on after it.
_OTHER = r"(?<![A-Za-z0-9@._%+/#-])[A-Za-z._%+/#-]*+[0-9@][A-Za-z0-9@._%+/#-]*+(?!\x20[0-9])"
_IDENTIFIER = "|".join([*(KINDS[k].replace(r"\G|", "") for k in ("email", "ip", "phone", "card")), _OTHER])
_HAS_KNOWN = r"[0-9A-Za-z]@[A-Za-z0-9-]+\.[A-Za-z0-9-]|[0-9]\.[0-9]+\.[0-9]+\.[0-9]|[0-9](?:[\x20-]?[0-9]){13}|\+[0-9]"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
_LINE, _BEFORE = "\x01", "\x02"  # in surroundings: the start of a line, another identifier
_BLOCK = 100


def _is_valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return match.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """What ``use`` makes of a value that is computed once, however often it appears there."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _ends(matches: Column, gaps: Column) -> Column:
    """Where each match ends: running totals of the lengths of matches and of the text before each.

    Totals are taken over blocks first, so that the work doesn't grow with the square of a text's matches.
    """
    total = lambda numbers, start=0: F.aggregate(numbers, F.lit(start) if isinstance(start, int) else start, lambda a, b: a + b)
    steps = F.transform(matches, lambda m, k: F.length(F.get(gaps, k)) + F.length(m))
    cut = lambda steps: F.transform(F.sequence(F.lit(0), F.floor((F.size(steps) - 1) / _BLOCK).cast("int")), lambda b: F.slice(steps, b * _BLOCK + 1, F.lit(_BLOCK)))
    before = lambda sums: F.transform(sums, lambda _, k: total(F.slice(sums, F.lit(1), k)))
    inside = lambda blocks, starts: F.flatten(F.transform(blocks, lambda b, at: _once(F.get(starts, at), lambda start: F.transform(b, lambda _, k: total(F.slice(b, F.lit(1), k + 1), start)))))
    return _once(steps, lambda steps: _once(cut(steps), lambda blocks: _once(F.transform(blocks, lambda b: total(b)), lambda sums: _once(before(sums), lambda starts: inside(blocks, starts)))))


def _matched(rows: DataFrame, patterns: dict[str, str], text: str = "text") -> DataFrame:
    """Instead of the text, for each pattern an array of ``match``, ``end`` and ``before``, the last characters before it."""
    kept = [c for c in rows.columns if c != text]
    empty = F.array().cast("array<string>")
    found, parts = {}, {}
    for name, pattern in patterns.items():
        able = F.col(text).contains(_NEEDS.get(name, ""))
        found[f"{name}_found"] = F.when(able, F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).otherwise(empty)
        parts[f"{name}_gaps"] = F.when(F.size(f"{name}_found") > 0, F.split(text, pattern, -1)).otherwise(empty)
    rows = computed_once(rows.withColumns(found)).select(*kept, *found, *(c.alias(name) for name, c in parts.items()))
    rows = computed_once(rows)
    some = lambda name: F.size(f"{name}_found") > 0
    ends = {f"{name}_ends": F.when(some(name), _ends(F.col(f"{name}_found"), F.col(f"{name}_gaps"))).otherwise(F.array().cast("array<int>")) for name in patterns}
    rows = computed_once(rows.withColumns(ends))
    tail = lambda name, k: F.right(F.concat(F.when(k == 0, "\n").otherwise(_BEFORE), F.get(f"{name}_gaps", k)), F.lit(80))
    each = lambda name: F.transform(f"{name}_found", lambda m, k: F.struct(m.alias("match"), F.get(f"{name}_ends", k).alias("end"), tail(name, k).alias("before")))
    return rows.select(*kept, *(each(name).alias(name) for name in patterns))


def _spans(kind: str) -> Column:
    """Valid matches as ``start``, place of the kind among ``KINDS``, and ``end``."""
    valid = F.filter(kind, lambda m: _is_valid(kind, m["match"]))
    return F.transform(valid, lambda m: F.struct((m["end"] - F.length(m["match"])).alias("start"), F.lit(list(KINDS).index(kind)).alias("kind"), m["end"].alias("end")))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, in order, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def identifiers(rows: DataFrame) -> DataFrame:
    """One row for each word with a digit or at sign, or number in groups: the other
    columns of ``rows``, ``start``, ``end``, ``value`` (a hash), ``kind`` if its form tells, and
    ``context``, the two words before it."""
    some = rows.where(F.col("text").rlike("[0-9@]"))
    each = _matched(some, {"identifier": _IDENTIFIER}).select(*[c for c in rows.columns if c != "text"], F.inline("identifier"))
    value = F.regexp_replace("match", r"[^A-Za-z0-9]+$", "")
    whole = lambda kind: F.col("match").rlike(f"^(?:{KINDS[kind]})$") & _is_valid(kind, F.col("match"))
    kind = reduce(lambda rest, k: F.when(whole(k), k).otherwise(rest), reversed(("email", "ip", "phone", "card")), F.lit(None).cast("string"))
    line = F.substring_index("before", "\n", -1)
    words = F.regexp_extract_all(F.lower(F.when(F.contains("before", F.lit("\n")), F.concat(F.lit(_LINE + " "), line)).otherwise(line)), F.lit(rf"[\p{{L}}{_LINE}{_BEFORE}]+"), F.lit(0))
    each = each.withColumns({"kind": kind, "words": words, "length": F.length(value)})
    each = computed_once(each).where("kind is not null or length >= 6").where(F.col("kind").isNotNull() | ~F.col("match").rlike(_HAS_KNOWN))
    start = F.col("end") - F.length("match")
    last = F.array_join(F.slice("words", F.greatest(F.size("words") - 1, F.lit(1)), F.lit(2)), " ")
    return each.select(*[c for c in rows.columns if c != "text"], start.alias("start"), (start + F.col("length")).alias("end"), F.xxhash64(F.lower(value)).alias("value"), "kind", last.alias("context"))


def learn_identifiers(found: DataFrame, support: int = 5, sure: float = 0.8, rounds: int = 4) -> tuple[DataFrame, DataFrame]:
    """Kinds of values (``value``, ``kind``) that their form doesn't tell, and the surroundings that do (``context``, ``kind``, ``score``).

    A context's score for a kind is the share of its distinct values that are of the kind, one more
    counted against it. It speaks if it has ``support`` such values and a score of ``sure`` or
    more. A value's score is the average over the contexts that it has, whether they speak or not.
    """
    edges = found.where(F.col("context").rlike(r"\p{L}")).groupBy("context", "value").agg(F.max("kind").alias("form")).checkpoint()
    learned = edges.sparkSession.createDataFrame([], "value bigint, learned string")
    before = 0
    for _ in range(rounds):
        known = salted_join(edges, learned, ["value"], "context", "left").withColumn("kind", F.coalesce("form", "learned"))
        by_kind = known.groupBy("context", "kind").agg(F.count("*").alias("n"))
        top = F.max(F.when(F.col("kind").isNotNull(), F.struct("n", "kind"))).alias("top")
        contexts = by_kind.groupBy("context").agg(F.sum("n").alias("all"), top).select("context", "top.kind", (F.col("top.n") / (F.col("all") + 1)).alias("score"), "top.n")
        contexts = contexts.where((F.col("n") >= support) & (F.col("score") >= sure)).select("context", "kind", "score").checkpoint()
        scored = salted_join(edges.where("form is null"), contexts, ["context"], "value", "left").groupBy("value", "kind").agg(F.count("*").alias("n"), F.sum("score").alias("score"))
        values = scored.groupBy("value").agg(F.sum("n").alias("n"), F.max(F.when(F.col("kind").isNotNull(), F.struct("score", "kind"))).alias("top"))
        learned = values.where(F.col("top.score") >= sure * F.col("n")).select("value", F.col("top.kind").alias("learned")).checkpoint()
        now = learned.count()
        if now == before:
            break
        before = now
    return learned.withColumnRenamed("learned", "kind"), contexts


def find_personal_data(docs: DataFrame, text: str = "text", key: str = "doc_id", support: int = 5, sure: float = 0.8) -> DataFrame:
    """One row per document: its key (as ``doc_id``), ``base`` (spans found by their form) and ``spans`` (these and the learned ones).

    A span has ``start`` and ``end`` (exclusive, in characters) and ``kind``, its place in ``KINDS``. Base spans
    of one kind don't overlap; those of two kinds may. Learned spans overlap no base span.

    Null and empty texts have no spans. Repeated rows each get a row, and count once when
    surroundings are learned. An empty table gives an empty result.
    """
    row = [F.col(key).alias("doc_id"), F.coalesce(F.concat(F.lit("="), F.col(key).cast("string")), F.lit("-")).alias("row"), F.xxhash64(text).alias("text_hash")]
    rows = docs.select(*row, F.coalesce(F.col(text), F.lit("")).alias("text"))
    found = identifiers(rows.drop("doc_id")).checkpoint()
    learned, _ = learn_identifiers(found, support, sure)
    others = salted_join(found.where("kind is null").drop("kind"), learned, ["value"], "text_hash")
    place = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int") - 1
    others = others.groupBy("row", "text_hash").agg(F.collect_set(F.struct("start", place.alias("kind"), "end")).alias("others"))
    base = _matched(rows, KINDS).select("doc_id", "row", "text_hash", F.concat(*map(_spans, KINDS)).alias("base"))
    both = salted_join(base, others, ["row", "text_hash"], "doc_id", "left")
    return both.select("doc_id", "base", F.when(F.col("others").isNull(), F.col("base")).otherwise(F.concat("base", "others")).alias("spans"))
