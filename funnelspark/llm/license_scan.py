"""Licences of files: notices matched to templates, and inheritance along the directories.

A file's lines and paragraphs are compared with usual notices and the telling paragraphs of standard headers; its
opening comment and, in a licence file, the whole text are compared with full headers and full licence texts.
The measure is the cosine of the TF-IDF vectors. A match of a whole text tells more than one of a single line, and an
``SPDX-License-Identifier`` names the licence itself.
How many documents hold a word is counted over the whole collection; words of no template weigh
as much as a word that every document holds. A line can only reach the threshold if it has one of a template's
heaviest words (the others are too light together), so only such lines are compared.
A file without a notice takes the licence of the nearest directory above it that has a
licence file. Everything is built from column expressions.
"""

from __future__ import annotations

from functools import cache
from importlib.resources import files as package_files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelspark.llm.storage import stored

THRESHOLD = 0.8

_GNU = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by "
        "the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
_APACHE = ('Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
           "with the License. You may obtain a copy of the License at")
_CC = "This work is licensed under a Creative Commons {} 4.0 International License."

# Usual notices and the paragraphs of standard headers that name the licence. Relatives are listed so that none passes for another.
TEMPLATES = {
    "AGPL-3.0": [_GNU.format("Affero General Public License", "3")],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", _APACHE, _APACHE + " http://www.apache.org/licenses/LICENSE-2.0"],
    "BSD-3-Clause": ["Redistribution and use in source and binary forms, with or without modification, are permitted."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", _CC.format("Attribution")],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", _CC.format("Attribution-NonCommercial")],
    "CC-BY-NC-ND-4.0": ["Licensed under CC BY-NC-ND 4.0.", _CC.format("Attribution-NonCommercial-NoDerivatives")],
    "CC-BY-NC-SA-4.0": ["Licensed under CC BY-NC-SA 4.0.", _CC.format("Attribution-NonCommercial-ShareAlike")],
    "CC-BY-ND-4.0": ["Licensed under CC BY-ND 4.0.", _CC.format("Attribution-NoDerivatives")],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", _CC.format("Attribution-ShareAlike")],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2.", _GNU.format("General Public License", "2")],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.", _GNU.format("General Public License", "3")],
    "LGPL-2.1": ["This work is licensed under the GNU Lesser General Public License, version 2.1.",
                 _GNU.format("Lesser General Public License", "2.1")],
    "LGPL-3.0": ["This work is licensed under the GNU Lesser General Public License, version 3.",
                 _GNU.format("Lesser General Public License", "3")],
    "MIT": ["Released under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
            'files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, '
            "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
            "Software is furnished to do so, subject to the following conditions:"],
    "MPL-2.0": ["This file is subject to the terms of the Mozilla Public License, version 2.0.",
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
                "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."],
}


@cache
def full_texts() -> dict[str, list[str]]:
    """The licence texts of the folder ``license_texts`` by their SPDX names."""
    found = {f.name.removesuffix(".txt"): [f.read_text("utf-8")] for f in package_files(__package__).joinpath("license_texts").iterdir()
             if f.name.endswith(".txt")}
    # Apart from one section, this one is the GPL under another name.
    name = "General Public License"
    found["AGPL-3.0"] = [t.replace(f"GNU {name}", f"GNU Affero {name}").replace(f"GNU {name.upper()}", f"GNU AFFERO {name.upper()}")
                         for t in found["GPL-3.0"]]
    return found


# LICENSE, COPYING.LESSER, LICENSE-MIT, license-apache-2.0.txt
LICENCE_FILE = r"(^|/)(licen[cs]e|copying)(\.[a-z]+|(-[a-z0-9+]+(\.[0-9]+)*)+(\.(txt|md|rst|html?))?)?$"
_WORDS = r"[^\p{L}\p{N}.]+|\.(?=\s|$)"
_BREAK = r"(?>\r\n|[\n\x0B\f\r\x85\u2028\u2029])"
_GAP = rf"{_BREAK}(?:[^\p{{L}}\p{{N}}\r\n]*+{_BREAK})++"  # lines without a word part paragraphs, also inside comments
_CODE = r"\R(?![ \t]*(?:#|//|\*|--|;|%|[\r\n]|$))"  # the end of a run of comment lines
_SPDX_ID = r"\(*[A-Za-z0-9](?:[A-Za-z0-9.:-]*[A-Za-z0-9])?\+?\)*"
_COMMENT = r"(?:#|//|/\*|\*|<!--|--|;|%|\.\.)"
_SPDX = rf"SPDX-License-Identifier:[ \t]*({_SPDX_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_SPDX_ID})*)"


_SPDX_LINE = rf"(?m)^[ \t]*{_COMMENT}*[ \t]*{_SPDX}[ \t]*(?:\*/|-->)?[ \t]*\r?$"


def _words(text):
    return F.filter(F.split(F.lower(text), _WORDS), lambda w: w != "")


def _opening(text: Column) -> Column:
    """The comment that a text begins with, or its first line."""
    begin = F.ltrim(text)
    return F.when(begin.startswith("/*"), F.substring_index(text, "*/", 1)).when(
        begin.startswith("<!--"), F.substring_index(text, "-->", 1)).otherwise(F.split(text, _CODE, 2)[0])


def _identifier(text: Column) -> Column:
    """The licence that an SPDX identifier names on a line of its own or in the opening comment; empty without one.

    Prose that only mentions an identifier has none.
    """
    line = F.regexp_extract(text, _SPDX_LINE, 1)
    comment = F.when(F.ltrim(text).rlike(f"^{_COMMENT}"), F.regexp_extract(_opening(text), _SPDX, 1))
    return F.when(line != "", line).otherwise(F.coalesce(comment, F.lit("")))


def template_weights(files: DataFrame, templates: dict[str, list[str]], texts: dict[str, list[str]]) -> DataFrame:
    """``template``, ``license``, ``whole`` (one of ``texts``), ``word``, ``weight`` (of the unit vector) and ``idf`` for every word."""
    spark = files.sparkSession
    listed = [(license, whole, text) for whole, group in ((False, templates), (True, texts))
              for license, notices in sorted(group.items()) for text in notices]
    given = spark.createDataFrame([(k, *t) for k, t in enumerate(listed)], "template int, license string, whole boolean, notice string")
    counts = given.select("template", "license", "whole", F.explode(_words(F.col("notice"))).alias("word")).groupBy(
        "template", "license", "whole", "word").agg(F.count(F.lit(1)).alias("tf"))
    vocabulary = F.split(F.lit(" ".join(sorted(
        r["word"] for r in counts.select("word").distinct().collect()))), " ")  # as short as the templates
    held = files.select(F.explode(F.array_union(F.array_intersect(_words(F.col("text")), vocabulary), F.array(F.lit("")))).alias("word"))
    held = stored(held.groupBy("word").agg(F.count(F.lit(1)).alias("df")), "word-counts")  # "" counts the files
    total = held.filter("word = ''").select("df").scalar()
    idf = F.log(F.coalesce(total, F.lit(0)) + 1) - F.log(F.coalesce("df", F.lit(0)) + 1) + 1
    raw = counts.join(held, "word", "left").select(
        "template", "license", "whole", "word", idf.alias("idf"), (F.col("tf") * idf).alias("weight"))
    length = raw.groupBy("template").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))
    return stored(raw.join(length, "template").select(
        "template", "license", "whole", "word", "idf", (F.col("weight") / F.col("length")).alias("weight")), "template-weights")


def _telling_words(weights: DataFrame, threshold: float) -> list[str]:
    """The heaviest words of each template, until the rest alone stays below ``threshold``."""
    by_template: dict[int, list[tuple[float, str]]] = {}
    for row in weights.collect():  # as many rows as the templates have words
        by_template.setdefault(row["template"], []).append((row["weight"], row["word"]))
    telling = set()
    for words in by_template.values():
        left = sum(w * w for w, _ in words)
        for weight, word in sorted(words, reverse=True):
            if left < threshold * threshold * 0.999:
                break
            telling.add(word)
            left -= weight * weight
    return sorted(telling)


def matched_notices(files: DataFrame, templates: dict[str, list[str]], texts: dict[str, list[str]], threshold: float) -> DataFrame:
    """``path``, ``license`` and ``score`` of the best notice of every file that has one."""
    weights = template_weights(files, templates, texts)
    telling = F.split(F.lit(" ".join(_telling_words(weights.filter("not whole"), threshold))), " ")
    text = F.col("text")
    licence_file = F.lower("path").rlike(LICENCE_FILE)
    likely = files.filter(F.arrays_overlap(_words(text), telling) | licence_file)
    wrapped = F.filter(F.split(text, _GAP), lambda block: block.rlike(r"\R"))
    pieces = likely.select("path", F.lit(False).alias("whole"), F.explode(F.concat(F.split(text, r"\R"), wrapped)).alias("piece")).unionByName(
        likely.select("path", F.lit(True).alias("whole"), F.when(licence_file, text).otherwise(_opening(text)).alias("piece")))
    pieces = pieces.withColumn("words", _words(F.col("piece"))).filter(
        F.arrays_overlap("words", telling) | (F.col("whole") & licence_file))
    key = ["path", "whole", "piece"]
    counts = pieces.select("path", "whole", F.md5("piece").alias("piece"), F.explode("words").alias("word")).groupBy(*key, "word").agg(
        F.count(F.lit(1)).alias("tf"))
    idf = weights.groupBy("word").agg(F.first("idf").alias("idf"))
    valued = counts.join(F.broadcast(idf), "word", "left").withColumn("value", F.col("tf") * F.coalesce("idf", F.lit(1.0)))
    length = valued.groupBy(*key).agg(F.sqrt(F.sum(F.col("value") ** 2)).alias("length"))
    dots = valued.join(F.broadcast(weights.drop("idf")), ["word", "whole"]).groupBy(*key, "template", "license").agg(
        F.sum(F.col("value") * F.col("weight")).alias("dot"))
    scored = dots.join(length, key).withColumn("score", F.least(F.lit(1.0), F.round(F.col("dot") / F.col("length"), 9)))
    named = files.filter(text.contains("SPDX-License-Identifier:")).select(
        "path", F.lit(2).alias("rank"), F.lit(1.0).alias("score"), _identifier(text).alias("license")).filter("license <> ''")
    best = scored.filter(F.col("score") >= threshold).select("path", F.col("whole").cast("int").alias("rank"), "score", "license").unionByName(
        named).groupBy("path").agg(F.max(F.struct("rank", "score", "license")).alias("best"))
    return best.select("path", "best.license", "best.score")


def scan_licenses(files: DataFrame, templates: dict[str, list[str]] | None = None, texts: dict[str, list[str]] | None = None,
                  threshold: float = THRESHOLD) -> DataFrame:
    """Every row of ``files`` (``path``, ``text``) with ``license``, ``score``, ``inherited`` and ``license_dir``.

    ``inherited`` is true where the licence comes from the licence file of ``license_dir``, the nearest directory
    at or above the file's own that has one with a known notice; ``score`` is that notice's then.
    ``templates`` are notices by licence, ``texts`` are full headers and licence texts.
    Without any licence, the columns are null and ``inherited`` is false. A missing text is empty, and a missing path
    stands for a file without directory that nothing is known of. Of several licence files in a directory, the best match counts. Repeated paths are one file: the best notice counts for all.
    """
    files = files.drop("license", "score", "inherited", "license_dir")
    notices = stored(matched_notices(files.filter("path is not null"), templates or TEMPLATES, texts or full_texts(), threshold), "notices")
    parent = F.regexp_replace("path", r"(^|/)[^/]*$", "")
    owners = stored(notices.filter(F.lower("path").rlike(LICENCE_FILE)).groupBy(parent.alias("above")).agg(
        F.max(F.struct("score", "license")).alias("found")), "licence-files")

    places = files.select(parent.alias("dir")).distinct().filter("dir is not null")
    names = F.split("dir", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(names)), lambda k: F.array_join(F.slice(names, F.lit(1), k), "/"))
    nearest = places.select("dir", F.explode(F.array_distinct(above)).alias("above")).join(owners, "above").groupBy("dir").agg(
        F.max(F.struct(F.length("above").alias("depth"), F.col("above"), F.col("found"))).alias("near"))
    nearest = stored(nearest, "directory-licences")

    own = notices.select(F.col("path").alias("_path"), F.struct("score", "license").alias("_own"))
    joined = files.join(own, F.col("path") == F.col("_path"), "left").join(
        nearest.select(F.col("dir").alias("_dir"), F.col("near").alias("_near")), parent == F.col("_dir"), "left")
    taken = F.coalesce("_own", "_near.found")
    inherited = F.col("_own").isNull() & F.col("_near").isNotNull()
    return joined.select(*files.columns, taken["license"].alias("license"), taken["score"].alias("score"),
                         inherited.alias("inherited"), F.when(inherited, F.col("_near.above")).alias("license_dir"))
