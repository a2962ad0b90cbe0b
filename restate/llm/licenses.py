"""Licences of files: notices compared with templates, and what folders pass on to their files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restate.llm.tables import written
from restate.operators.joins import join_small

# Usual notices of each licence, by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0",
                   "you may not use this file except in compliance with the License"],
    "MIT": ["Released under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "GPL-3.0": ["licensed under the GNU General Public License, version 3",
                "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3"],
    "GPL-2.0": ["licensed under the GNU General Public License, version 2"],
    "LGPL-3.0": ["licensed under the GNU Lesser General Public License, version 3"],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License",
                     "Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0",
                     "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC0-1.0": ["dedicated to the public domain under CC0 1.0"],
}
# A sentence without any of these words is no notice.
CUE = r"(?i)licen[cs]|permission is|redistribution|public domain|\bCC[ -]?(BY|0)\b"
SENTENCE = r"\n|(?<=[.;!?])\s+"
TERM = r"[a-z]+|[0-9]+"
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)([.-][^/]*)?$"


def _terms(text: DataFrame, key: str) -> DataFrame:
    return (text.select(key, F.explode(F.regexp_extract_all(F.lower(key), F.lit(TERM), F.lit(0))).alias("term"))
            .groupBy(key, "term").agg(F.count("*").alias("times")))


def match_notices(notices: DataFrame, least: float) -> DataFrame:
    """``notice, license, score``: the template nearest to each distinct notice, if near enough.

    Nearness is the cosine of term counts weighted by how rare a term is among all notices. Only
    terms that a notice shares with a template are multiplied.
    """
    templates = notices.sparkSession.createDataFrame(
        [(name, text) for name, texts in TEMPLATES.items() for text in texts], "license string, template string")
    counts = _terms(notices, "notice")
    rarity = written(counts.groupBy("term").agg(F.count("*").alias("notices")), "licenses")
    total = notices.count()
    weight = F.log((F.lit(total) + 1) / (F.coalesce("notices", F.lit(0)) + 1)) + 1
    weighted = join_small(counts, rarity, "term").select("notice", "term", (F.col("times") * weight).alias("w"))
    known = (_terms(templates, "template").join(rarity, "term", "left")
             .select("template", "term", (F.col("times") * weight).alias("v")))
    sizes = known.groupBy("template").agg(F.sqrt(F.sum(F.col("v") * F.col("v"))).alias("template_size"))
    own = weighted.groupBy("notice").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("size"))
    # The templates are the fixed table above, so they can go to every task.
    return (weighted.join(F.broadcast(known), "term")
            .groupBy("notice", "template").agg(F.sum(F.col("w") * F.col("v")).alias("dot"))
            .join(own, "notice").join(F.broadcast(sizes), "template").join(F.broadcast(templates), "template")
            .withColumn("score", F.col("dot") / F.col("size") / F.col("template_size"))
            .groupBy("notice").agg(F.max(F.struct("score", "license")).alias("best"))
            .where(F.col("best.score") >= least).select("notice", "best.license", "best.score"))


def scan_licenses(files: DataFrame, path_col: str = "path", text_col: str = "text", least: float = 0.7) -> DataFrame:
    """Find the licence of every file.

    Every sentence of a text that could be a notice is compared with the templates; the nearest one
    decides. A file without a notice takes the licence of the nearest folder above it, or its own,
    that holds a licence file (``LICENSE``, ``COPYING`` or ``NOTICE``) with one.

    Returns ``path, license, score, origin`` for each row: origin is ``own``, ``inherited`` or null.
    Null and empty texts have no notice; a file with a null path inherits nothing. If licence files
    of one folder differ, the better match counts, then the later identifier. Repeated rows keep their
    place; other columns are ignored.
    """
    rows = files.select(F.col(path_col).alias("path"), F.col(text_col).alias("text"))
    found = written(rows.where(F.col("text").rlike(CUE)).select(
        "path", F.xxhash64("text").alias("content"), F.explode(F.split("text", SENTENCE)).alias("notice"))
        .where(F.col("notice").rlike(CUE)).distinct(), "licenses")
    matches = written(match_notices(found.select("notice").distinct(), least), "licenses")
    own = written(join_small(found, matches, "notice").groupBy("path", "content")
                  .agg(F.max(F.struct("score", "license")).alias("own")), "licenses")

    folder = F.regexp_replace("path", r"/?[^/]*$", "")
    folders = (own.where(F.col("path").rlike(LICENCE_FILE)).groupBy(folder.alias("above"))
               .agg(F.max("own").alias("given")))
    steps = F.split("folder", "/")
    above = F.explode(F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/")))
    inherited = (join_small(rows.where(F.col("path").isNotNull()).select(folder.alias("folder")).distinct()
                            .select("folder", above.alias("above")).distinct(), folders, "above")
                 .groupBy("folder").agg(F.max_by("given", F.length("above")).alias("given")))
    keyed = rows.select("path", folder.alias("folder"), F.xxhash64("text").alias("content"))
    both = join_small(join_small(keyed, written(inherited, "licenses"), "folder", "left")
                      .withColumnRenamed("path", "file"),
                      own.withColumnRenamed("content", "of"),
                      F.col("file").eqNullSafe(F.col("path")) & (F.col("content") == F.col("of")), "left")
    best = F.coalesce("own", "given")
    return both.select(F.col("file").alias(path_col), best["license"].alias("license"), best["score"].alias("score"),
                       F.when(F.col("own").isNotNull(), "own").when(F.col("given").isNotNull(), "inherited").alias("origin"))
