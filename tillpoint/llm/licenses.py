"""Find license notices in documents with MinHash bands over text windows.

For every template the text is cut into overlapping windows of the template's
own length.  A window is a candidate if one of its band minima equals the
template's; then the share of the template's shingles that occur around the
window decides.  Notices of related licenses differ in a few words only, so the
words that tell them apart must be there too, and of notices that overlap the one
with the largest share counts.  All of it is DataFrame functions.

A window steps on by a quarter of its length, so one window shares at least 7 of
8 shingles with an unchanged notice and, at 8 bands of one hash, misses it with a
probability under 1e-5; with a fifth of the notice changed, under 1e-3.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillpoint.llm.rows import materialise

# Notices by SPDX identifier: short statements and the standard paragraphs.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files (the \"Software\"), to deal in the Software "
            "without restriction, including without limitation the rights to use, copy, modify, merge, "
            "publish, distribute, sublicense, and/or sell copies of the Software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed "
                   "under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR "
                   "CONDITIONS OF ANY KIND, either express or implied."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the "
                "terms of the GNU General Public License as published by the Free Software Foundation, "
                "either version 3 of the License, or (at your option) any later version."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, "
                     "are permitted provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the "
                "terms of the GNU General Public License as published by the Free Software Foundation; "
                "either version 2 of the License, or (at your option) any later version."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the "
                 "terms of the GNU Lesser General Public License as published by the Free Software "
                 "Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the "
                 "terms of the GNU Lesser General Public License as published by the Free Software "
                 "Foundation, either version 3 of the License, or (at your option) any later version."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the "
                 "terms of the GNU Affero General Public License as published by the Free Software "
                 "Foundation, either version 3 of the License, or (at your option) any later version."),
    *[(f"CC-{short}-4.0", f"This work is licensed under a Creative Commons {name} 4.0 International License.")
      for short, name in (("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
                          ("BY-NC", "Attribution-NonCommercial"),
                          ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                          ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))],
]
# Words that tell a license and its version from its relatives.  A notice must have
# those of these phrases that its template has.
TELLING = ["gnu general public license", "gnu lesser general public license",
           "gnu affero general public license", "version 2", "version 2 1", "version 3",
           "attribution 4 0", "attribution sharealike 4 0", "attribution noderivatives 4 0",
           "attribution noncommercial 4 0", "attribution noncommercial sharealike 4 0",
           "attribution noncommercial noderivatives 4 0", "mozilla public license v 2 0"]
# Some notices have no more than five words, so shingles are short.
SHINGLE_WORDS = 3
BANDS = 8
STEP = 4
MIN_CONTAINMENT = 0.8


def _words(text: Column) -> Column:
    return F.split(F.lower(F.btrim(F.regexp_replace(F.coalesce(text, F.lit("")),
                                                    r"[^\p{L}\p{N}]+", " "))), " ")


def _shingled(words: Column, combine) -> Column:
    """The shingles of an array of words, each combined into one value."""
    last = F.size(words) - SHINGLE_WORDS
    return F.when(last >= 0, F.transform(
        F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
        lambda i: combine(*[F.get(words, i + n) for n in range(SHINGLE_WORDS)]))).otherwise(F.array())


def _minimum(shingles: Column, band: int) -> Column:
    """The least hash of the shingles in a band."""
    return F.array_min(F.transform(shingles, lambda s: F.xxhash64(s, F.lit(band))))


def _computed(frame: DataFrame, name: str, value: Column) -> DataFrame:
    """Adds a column that is worked out once for each row.

    A filter on an ordinary column can bring Spark to repeat the expression
    wherever it is used, here once for each word; it does not look into generators.
    """
    return frame.select("*", F.explode(F.array(value)).alias(name))


def _templates(spark: SparkSession, templates: list[tuple[str, str]]) -> DataFrame:
    """A row (license, notice, length, keys, seeds) for each template.

    ``keys`` are the band minima, ``seeds`` the shingles that they come from.
    """
    listed = F.array(*[F.struct(F.lit(name).alias("license"), F.lit(text).alias("text"))
                       for name, text in templates])
    known = spark.range(1).select(F.inline(listed))
    known = _computed(known, "words", _words(F.col("text")))
    known = _computed(known, "hashes", _shingled(F.col("words"), F.xxhash64))
    known = _computed(known, "keys", F.array(*[_minimum(F.col("hashes"), b) for b in range(BANDS)]))
    seeds = F.filter("hashes", lambda s: F.arrays_overlap(
        F.array(*[F.xxhash64(s, F.lit(band)) for band in range(BANDS)]), F.col("keys")))
    telling = F.filter(F.array(*map(F.lit, TELLING)), lambda phrase: _has(F.col("words"), phrase))
    return known.select("license", F.array_distinct(_shingled(F.col("words"), _phrase)).alias("notice"),
                        telling.alias("telling"),
                        F.size("hashes").alias("length"), "keys", seeds.alias("seeds"))


def _phrase(*words: Column) -> Column:
    return F.concat_ws(" ", *words)


def _has(words: Column, phrase: Column) -> Column:
    """Whether the words of a phrase follow each other in an array of words."""
    space = F.lit(" ")
    return F.contains(F.concat(space, F.array_join(words, " "), space), F.concat(space, phrase, space))


def _best(found: DataFrame, reach: int) -> DataFrame:
    """The notices (id, version, license, containment, start, first, last) without those
    that share most of their words with a better one of another license.

    No notice is longer than ``reach`` words.
    """
    near = Window.partitionBy("id", "version").orderBy("first").rangeBetween(-reach, reach)
    others = F.collect_list(F.struct("license", "containment", "first", "last")).over(near)

    def better(other: Column) -> Column:
        shared = F.least("last", other["last"]) - F.greatest("first", other["first"])
        shorter = F.least(F.col("last") - F.col("first"), other["last"] - other["first"])
        return ((other["license"] != F.col("license")) & (other["containment"] > F.col("containment"))
                & (2 * shared > shorter))

    return found.distinct().withColumn("others", others).where(~F.exists("others", better))


def license_notices(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id",
                    text_col: str = "text",
                    templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """The licenses that each document states.

    Returns ``id_col``, license, containment (the largest share of a notice's
    shingles found together) and first_word (where the first such notice starts,
    about).  Documents without a notice, with a null or a shorter text have no
    row; repeated rows with one id and text have one.
    """
    known = materialise(spark, _templates(spark, TEMPLATES if templates is None else templates),
                        "license-templates")
    seeds = [s for row in known.select(F.explode("seeds").alias("s")).distinct().collect() for s in row]
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    rows = _computed(rows, "words", _words(F.col("text")))
    hashed = (_computed(rows, "hashes", _shingled(F.col("words"), F.xxhash64))
              .select("id", F.xxhash64("text").alias("version"), "words", "hashes"))
    # Few documents pass; they are written so that the windows below read their
    # hashes instead of working them out again.
    seeded = materialise(spark, hashed.where(
        F.arrays_overlap("hashes", F.array(*[F.lit(s) for s in seeds]))), "license-hashes")

    # The templates are a fixed list, so a broadcast holds them.
    near = seeded.join(F.broadcast(known), F.arrays_overlap("hashes", "seeds"))
    step = F.greatest(F.lit(1), F.floor(F.col("length") / STEP).cast("int"))

    def agrees(start: Column) -> Column:
        window = F.slice("hashes", start + 1, F.col("length"))
        return reduce(or_, [_minimum(window, b) == F.get("keys", F.lit(b)) for b in range(BANDS)])

    def surroundings(start: Column) -> Column:
        begin = F.greatest(F.lit(1), start + 1 - step)
        return F.struct(start.alias("start"), begin.alias("begin"), F.slice(
            "words", begin, F.col("length") + 2 * step + SHINGLE_WORDS - 1).alias("around"))

    # Windows are compared inside their row: only candidates become rows, each with
    # no more of the text than lies around it.
    windows = F.filter(F.sequence(F.lit(0), F.size("hashes") - 1, step), agrees)
    candidates = near.select("id", "version", "license", "notice", "telling",
                             F.inline(F.transform(windows, surroundings)))
    candidates = _computed(candidates, "phrases", _shingled(F.col("around"), _phrase))
    shared = F.size(F.array_intersect("phrases", "notice")) / F.size("notice")
    places = F.filter(F.transform("phrases", lambda p, i: F.when(F.array_contains("notice", p), i)),
                      lambda i: i.isNotNull())
    found = (candidates.withColumn("containment", shared)
             .where((F.col("containment") >= MIN_CONTAINMENT)
                    & F.forall("telling", lambda phrase: _has(F.col("around"), phrase)))
             .select("id", "version", "license", "containment", "start",
                     (F.col("begin") + F.array_min(places)).alias("first"),
                     (F.col("begin") + F.array_max(places) + SHINGLE_WORDS).alias("last")))
    # What lies around a window is at most half as long again as the notice, and a few words.
    reach = 2 * (known.agg(F.coalesce(F.max("length"), F.lit(0))).first()[0] + 2 * SHINGLE_WORDS)
    return (_best(found, reach).groupBy("id", "version", "license")
            .agg(F.max("containment").alias("containment"), F.min("start").alias("first_word"))
            .select(F.col("id").alias(id_col), "license", "containment", "first_word"))
