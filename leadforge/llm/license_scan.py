"""Licence notices in documents, compared with templates by their word pairs.

A notice may be wrapped over lines, stand inside a longer sentence or run over several, so
a text is taken as one row of words, in lower case and without signs. Runs of words of up to
twice a template's length are compared with it by the Dice coefficient: twice the shared
pairs of neighbouring words over the pairs of both. Its bound says how many of a template's
pairs a text must hold at all, which rules out nearly all texts before any run is looked at.

Everything is built from Spark SQL functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_SIMILARITY = 0.8
_SIGNS = r"[^\p{L}\p{N}]+"

_GNU = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by "
    "the Free Software Foundation, either version {} of the License, or (at your option) any later version"
)
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
    "in the documentation and/or other materials provided with the distribution"
)

# Licence identifiers with whole notices, opening sentences and usual short notices.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("AGPL-3.0", _GNU.format("Affero General Public License", "3")),
    ("GPL-2.0", _GNU.format("General Public License", "2")),
    ("GPL-3.0", _GNU.format("General Public License", "3")),
    ("LGPL-2.1", _GNU.format("Lesser General Public License", "2.1")),
    ("LGPL-3.0", _GNU.format("Lesser General Public License", "3")),
    ("BSD-2-Clause", _BSD),
    ("BSD-3-Clause", f"{_BSD}. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/"),
]


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def word_pairs(text: Column) -> Column:
    """Each word with the next one, letters in lower case and signs dropped; the last is null."""
    words = F.split(F.regexp_replace(text, f"^{_SIGNS}", ""), _SIGNS)
    return _let(words, lambda w: F.zip_with(w, F.slice(w, 2, F.size(w)), lambda a, b: F.lower(F.concat(a, F.lit(" "), b))))


def _best_run(marks: Column, k: Column, template: Column) -> Column:
    """The run most similar to the template of those that start at mark ``k``.

    Pairs that the template lacks count each time they occur, its own pairs once.
    """
    first = F.get(marks, k)["at"]
    near = F.filter(F.slice(marks, k + 1, template["longest"]), lambda m: m["at"] < first + template["longest"])

    def longer(run: Column, mark: Column) -> Column:
        again = F.array_contains(run["seen"], mark["pair"])
        grown = F.struct(
            F.when(again, run["seen"]).otherwise(F.array_append(run["seen"], mark["pair"])).alias("seen"),
            (run["repeated"] + again.cast("int")).alias("repeated"),
        )

        def compared(now: Column) -> Column:
            pairs = mark["at"] - first + 1 - now["repeated"]
            similarity = 2 * F.size(now["seen"]) / (pairs + F.size(template["pairs"]))
            found = F.struct(similarity.alias("similarity"), F.size(now["seen"]).alias("shared"), mark["at"].alias("end"))
            return F.struct(now["seen"].alias("seen"), now["repeated"].alias("repeated"), F.greatest(run["best"], found).alias("best"))

        return _let(grown, compared)

    nothing = F.struct(F.lit(0.0).alias("similarity"), F.lit(0).alias("shared"), F.lit(0).alias("end"))
    start = F.struct(F.array().cast("array<string>").alias("seen"), F.lit(0).alias("repeated"), nothing.alias("best"))
    return F.aggregate(near, start, longer, lambda run: F.struct(
        (-run["best"]["shared"]).alias("order"), (-run["best"]["similarity"]).alias("unlike"), template["license"].alias("license"),
        first.alias("first"), run["best"]["end"].alias("last"),
    ))


def _runs(pairs: Column, template: Column) -> Column:
    """The best run from each place where a stretch of the template's pairs starts."""
    places = F.transform(pairs, lambda pair, at: F.struct(at.alias("at"), pair.alias("pair")))
    shared = F.filter(places, lambda place: F.array_contains(template["pairs"], place["pair"]))

    def from_stretches(marks: Column) -> Column:
        # A run gains by every shared pair right before it, so it starts with a stretch.
        starts = F.filter(F.sequence(F.lit(0), F.size(marks) - 1), lambda k: (
            ((k == 0) | (F.get(marks, k - 1)["at"] < F.get(marks, k)["at"] - 1))
            & (F.get(marks, k + template["fewest"] - 1)["at"] < F.get(marks, k)["at"] + template["longest"])
        ))
        return F.transform(starts, lambda k: _best_run(marks, k, template))

    return _let(shared, from_stretches)


def _apart(runs: Column) -> Column:
    """Of runs that have words in common, the first in order."""
    def add(kept: Column, run: Column) -> Column:
        taken = F.exists(kept, lambda other: (other["first"] <= run["last"] + 1) & (run["first"] <= other["last"] + 1))
        return F.when(taken, kept).otherwise(F.array_append(kept, run))

    return _let(F.array_sort(runs), lambda r: F.aggregate(r, F.slice(r, 1, 0), add))


def find_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text: str = "text",
    templates: list[tuple[str, str]] | None = None,
    least: float = LEAST_SIMILARITY,
) -> DataFrame:
    """``(id, passage_no, license, similarity, passage)``: the passages that match a licence.

    A passage reaches from the first to the last word that a notice shares with its
    template, over line breaks and sentences. Of overlapping matches the one that shares
    most word pairs stays; on a tie the more similar one, then the licence first in the
    alphabet. ``passage_no`` is the number of the line or sentence in which the passage
    starts, from 0. Texts that are null, empty or without a match give no row; equal rows
    of ``docs`` give their matches once. Other columns are not read.
    """
    rows = docs.sparkSession.createDataFrame(TEMPLATES if templates is None else templates, "license string, notice string")
    pairs = word_pairs(F.regexp_replace("notice", f"{_SIGNS}$", ""))  # signs at the end would make a pair with an empty word
    known = [(r[0], r[1]) for r in rows.select("license", F.array_distinct(F.array_compact(pairs))).collect() if r[1]]
    # 2 * shared / (run + template) >= least needs this share of the template's pairs.
    fewest = [math.ceil(len(pairs) * least / (2 - least) - 1e-9) for _, pairs in known]
    forms = F.array(*[
        F.struct(F.lit(name).alias("license"), F.lit(pairs).alias("pairs"), F.lit(few).alias("fewest"), F.lit(math.ceil(len(pairs) * max(2, (2 - least) / least))).alias("longest"))
        for (name, pairs), few in zip(known, fewest)
    ])
    every = F.lit(sorted({pair for _, pairs in known for pair in pairs}))

    texts = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    paired = texts.withColumn("pairs", word_pairs(F.col("text"))).withColumn("shared", F.array_intersect("pairs", every))
    paired = paired.filter(F.size("shared") >= min(fewest))
    fitting = F.filter(forms, lambda form: F.size(F.array_intersect(F.col("shared"), form["pairs"])) >= form["fewest"])
    runs = F.flatten(F.transform(fitting, lambda form: _runs(F.col("pairs"), form)))
    found = paired.select("id", "text", F.explode(_apart(F.filter(runs, lambda run: -run["unlike"] >= least))).alias("run"))

    # Words with the signs before them, to cut the passage from the text as it was written.
    words = F.regexp_extract_all("text", F.lit(r"[^\p{L}\p{N}]*[\p{L}\p{N}]+"), F.lit(0))
    first, last = F.col("run.first"), F.col("run.last")
    cut = found.select("id", "run", words.alias("words"))
    before = F.regexp_replace(F.array_join(F.slice("words", F.lit(1), first + 1), ""), r"[\p{L}\p{N}]+$", "")
    return cut.select(
        F.col("id").alias(id_col),
        (F.size(F.split(before, r"\n+|(?<=[.!?;:])\s+")) - 1).alias("passage_no"),
        F.col("run.license").alias("license"),
        (-F.col("run.unlike")).alias("similarity"),
        F.regexp_replace(F.array_join(F.slice("words", first + 1, last - first + 2), ""), f"^{_SIGNS}", "").alias("passage"),
        first.alias("first"),
    ).distinct().drop("first")
