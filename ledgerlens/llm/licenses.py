"""Licence notices in documents, by the Dice coefficient of word bigrams.

A notice may stand anywhere in a text: all stretches of words whose size allows
the wanted coefficient are compared with each template.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.operators.parse import computed_once

MOST_TEMPLATES = 2000  # they are sent to all workers

# Full texts, in files named by SPDX identifier.
TEXTS = Path(__file__).with_name("license_texts")

# Short notices, by SPDX identifier.
NOTICES = [
    ("0BSD", "Released under the Zero-Clause BSD License."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    (
        "AGPL-3.0",
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero
        General Public License as published by the Free Software Foundation, either version 3 of the License, or (at
        your option) any later version.""",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is
        distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
        See the License for the specific language governing permissions and limitations under the License.""",
    ),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC0-1.0", "Released under CC0 1.0 Universal."),
    (
        "CC0-1.0",
        """To the extent possible under law, the author has dedicated all copyright and related and neighboring rights
        to this software to the public domain worldwide. This software is distributed without any warranty.""",
    ),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    (
        "GPL-2.0",
        """This program is free software; you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation; either version 2 of the License, or (at your
        option) any later version.""",
    ),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    (
        "GPL-3.0",
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
        option) any later version.""",
    ),
    ("ISC", "Released under the ISC License."),
    (
        "ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    (
        "LGPL-2.1",
        """This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser
        General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at
        your option) any later version.""",
    ),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    (
        "LGPL-3.0",
        """This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser
        General Public License as published by the Free Software Foundation, either version 3 of the License, or (at
        your option) any later version.""",
    ),
    ("MIT", "Released under the MIT License."),
    (
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions:""",
    ),
    ("MPL-2.0", "Released under the Mozilla Public License, version 2.0."),
    (
        "MPL-2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
    ),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]


def license_templates(spark: SparkSession) -> DataFrame:
    """Notices and full texts of common licences: ``license`` and ``template``. Add rows to find others."""
    texts = [(path.stem, path.read_text("utf-8")) for path in sorted(TEXTS.glob("*.txt"))]
    return spark.createDataFrame(NOTICES + texts, "license string, template string")


_OTHER = r"[^\p{L}\p{N}]+"


def _words(text: Column) -> Column:
    return F.split(F.trim(F.regexp_replace(F.lower(text), _OTHER, " ")), " ")


def _pairs(words: str) -> Column:
    """A hash of each word and the next one."""
    return F.transform(F.slice(words, F.lit(1), F.size(words) - 1), lambda w, k: F.xxhash64(w, F.get(words, k + 1)))


def _apart(matches: Column, kind: str) -> Column:
    """Of matches with ``first`` and ``last`` places, in order of preference, those that overlap none taken before."""
    free = lambda taken, m: ~F.exists(taken, lambda t: (t["first"] <= m["last"]) & (m["first"] <= t["last"]))
    return F.aggregate(matches, F.array().cast(kind), lambda taken, m: F.when(free(taken, m), F.concat(taken, F.array(m))).otherwise(taken))


def _templates(templates: DataFrame, dice: float) -> DataFrame:
    """Each template's distinct bigrams (``wanted``, ``m`` of them), the ``needed`` number of them in any match,
    the ``most`` bigrams of a match, and ``some`` bigrams of which every match has one."""
    known = computed_once(templates.select("license", _words(F.col("template")).alias("words"))).where(F.size("words") > 1)
    # Long words first: they are rare in other texts.
    long_first = F.transform("pairs", lambda pair, k: F.struct((-F.length(F.get("words", k)) - F.length(F.get("words", k + 1))).alias("less"), pair.alias("pair")))
    known = known.withColumn("pairs", _pairs("words")).withColumn("wanted", F.array_distinct(F.array_sort(long_first)["pair"]))
    share = dice / (2 - dice)
    known = known.select("license", "wanted", F.size("wanted").alias("m"), F.floor(F.size("pairs") / share + 1e-9).cast("int").alias("most"))
    known = known.withColumn("needed", F.ceil(F.col("m") * share - 1e-9).cast("int"))
    known = known.withColumn("some", F.slice("wanted", F.lit(1), F.col("m") - F.col("needed") + 1))
    rows = known.limit(MOST_TEMPLATES + 1).collect()
    if len(rows) > MOST_TEMPLATES:
        raise ValueError(f"more than {MOST_TEMPLATES} license templates")
    kind = "template int, license string, wanted array<bigint>, m int, most int, needed int, some array<bigint>"
    return templates.sparkSession.createDataFrame([(k, *r) for k, r in enumerate(rows)], kind)


def _best_end(start: Column, dice: float) -> Column:
    """The best match that begins at a place of ``steps``, if it reaches ``dice``.

    A step tells where its bigram stood before (``last``), whether the template has it (``hit``), and whether
    a run of such steps ends there (``stop``). Going on over a bigram of the template never lowers the coefficient. So the
    best stretches begin and end with runs of such bigrams. A bigram is counted where it first stands after the start.
    """
    place = start["place"]
    steps = F.slice("steps", place + 1, F.greatest(F.col("most"), start["run"]))

    def go_on(sums: Column, step: Column) -> Column:
        new = (step["last"] < place).cast("int")
        length, every = sums["length"] + 1, sums["every"] + new
        shared = sums["shared"] + F.when(step["hit"], new).otherwise(0)
        value = 2 * shared / (every + F.col("m"))
        able = step["stop"] & (shared >= F.col("needed")) & ((length <= F.col("most")) | (length <= start["run"]))
        better = able & (value >= sums["value"])
        return F.struct(length.alias("length"), every.alias("every"), shared.alias("shared"), F.when(better, value).otherwise(sums["value"]).alias("value"), F.when(better, length).otherwise(sums["best"]).alias("best"))

    zero = F.struct(*(F.lit(0).alias(c) for c in ("length", "every", "shared")), F.lit(dice).alias("value"), F.lit(0).alias("best"))
    match = lambda s: F.struct((-s["value"]).alias("less"), (-s["best"]).alias("shorter"), place.alias("first"), (place + s["best"] - 1).alias("last"))
    return F.aggregate(steps, zero, go_on, match)


def _steps(likely: DataFrame, known: DataFrame) -> DataFrame:
    """For each text and template that share one of the template's ``some`` bigrams: the text's ``steps`` and ``starts``.

    Texts and templates meet by their bigrams. Only texts that have enough of the template's bigrams stay.
    """
    places = likely.select("row", F.posexplode("pairs").alias("place", "pair"))
    wanted = F.broadcast(known.select("template", F.explode("wanted").alias("pair"), F.lit(True).alias("hit")))  # of at most MOST_TEMPLATES
    some = F.broadcast(known.select("template", F.explode("some").alias("pair")))
    pairs = likely.select("row", F.explode(F.array_distinct("pairs")).alias("pair"))
    met = pairs.select("row", "pair").join(some, "pair").select("row", "template").distinct()
    shared = pairs.join(met, "row").join(wanted, ["template", "pair"]).groupBy("row", "template").agg(F.count("*").alias("shared"))
    both = shared.join(F.broadcast(known.select("template", "license", "m", "most", "needed")), "template").where("shared >= needed").drop("shared")

    before = F.coalesce(F.lag("place").over(Window.partitionBy("row", "pair").orderBy("place")), F.lit(-1))
    # Only texts with a match in reach are cut into places.
    near = places.join(both.select("row").distinct(), "row", "left_semi").withColumn("last", before)
    step = near.join(both.select("row", "template"), "row").join(wanted, ["template", "pair"], "left").select("row", "template", F.struct("place", "last", F.col("hit").isNotNull().alias("hit")).alias("step"))
    steps = computed_once(step.groupBy("row", "template").agg(F.array_sort(F.collect_list("step")).alias("steps")))
    hit = lambda k: F.coalesce(F.get("steps", k)["hit"], F.lit(False))
    steps = computed_once(steps.withColumn("steps", F.transform("steps", lambda s, k: F.struct(s["last"].alias("last"), s["hit"].alias("hit"), (s["hit"] & ~hit(k + 1)).alias("stop"), (s["hit"] & ~hit(k - 1)).alias("start")))))
    ends = F.filter(F.transform("steps", lambda s, k: F.when(s["stop"], k)), lambda k: k.isNotNull())
    begins = F.filter(F.transform("steps", lambda s, k: F.when(s["start"], k)), lambda k: k.isNotNull())
    steps = computed_once(steps.withColumn("ends", ends).withColumn("begins", begins))
    return steps.withColumn("starts", F.transform("begins", lambda p, k: F.struct(p.alias("place"), (F.get("ends", k) - p + 1).alias("run")))).join(both, ["row", "template"]).drop("ends", "begins")


def find_licenses(docs: DataFrame, templates: DataFrame | None = None, dice: float = 0.85, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document and licence found in it: the key (as ``doc_id``),
    ``license``, ``dice`` (best coefficient), ``passages`` (distinct ones that
    match) and ``passage`` (the best match, normalised).

    ``templates`` has rows like those of ``license_templates``, which are the default.

    A passage is any stretch of words, in lower case with one space for anything but
    letters and digits. Twice the distinct bigrams that it shares with a template,
    divided by the distinct bigrams of both, is the coefficient. With sizes m <= n it is
    2m / (m + n) at most, which bounds a passage's length by that of the template;
    only a passage that has no other bigrams may be longer.

    Of passages that overlap only one counts: for one template that with the highest
    coefficient, among templates that whose coefficient is furthest above ``dice``, times
    the bigrams of both, of equally good ones the first by name. Null and empty texts, and those
    of one word, match nothing; repeated rows with one key are counted together.
    """
    known = _templates(license_templates(docs.sparkSession) if templates is None else templates, dice)
    rare = ",".join(f"{r.pair}L" for r in known.select(F.explode("some").alias("pair")).distinct().collect())

    # Each stage is computed once: a filter on it would otherwise work out all stages before it again for every word.
    cut = computed_once(docs.where(F.col(text).isNotNull()).select(F.col(key).alias("doc_id"), F.xxhash64(text).alias("text_hash"), _words(F.col(text)).alias("words")))
    cut = computed_once(cut.where(F.size("words") > 1).withColumn("pairs", _pairs("words")))
    likely = cut.where(F.expr(f"exists(pairs, p -> p in ({rare or 'null'}))")).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    own = "array<struct<less:double,shorter:int,first:int,last:int>>"
    matches = F.array_sort(F.filter(F.transform("starts", lambda start: _best_end(start, dice)), lambda m: m["shorter"] < 0))
    each = computed_once(_steps(likely, known).select("row", "license", "m", matches.alias("matches"))).where(F.size("matches") > 0)
    each = each.select("row", "license", "m", F.explode(_apart(F.col("matches"), own)).alias("match")).join(likely.select("row", "doc_id", "text_hash", "words"), "row")
    length = F.col("match.last") - F.col("match.first") + 2
    passage = F.array_join(F.slice("words", F.col("match.first") + 1, length), " ")
    # A whole licence goes before a notice inside it, and a closer template before others of its size.
    beyond = (-F.col("match.less") - dice + 1e-6) * (F.col("m") + length - 1)
    found = each.select("doc_id", "text_hash", F.struct((-beyond).alias("rank"), "license", "match.first", "match.last", (-F.col("match.less")).alias("dice"), passage.alias("passage")).alias("match"))
    ranked = found.groupBy("doc_id", "text_hash").agg(F.array_sort(F.collect_set("match")).alias("matches"))
    kind = "array<struct<rank:double,license:string,first:int,last:int,dice:double,passage:string>>"
    kept = ranked.select("doc_id", F.explode(_apart(F.col("matches"), kind)).alias("match")).select("doc_id", "match.license", "match.dice", "match.passage")
    return (
        kept.groupBy("doc_id", "license")
        .agg(F.max("dice").alias("dice"), F.count_distinct("passage").alias("passages"), F.min(F.struct(-F.col("dice"), "passage")).alias("best"))
        .select("doc_id", "license", "dice", "passages", "best.passage")
    )
