"""Which licence each file is under.

Licence notices (lines of headers and of licence files) are compared with the wording of
known notices by the cosine of sparse TF-IDF vectors. A file without a notice of
its own inherits from the nearest directory above it that has a licence file.

Only built-in functions are used. The notices below are a small constant table.
"""

from __future__ import annotations

from math import log, sqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from critgrid.llm.common import stored

#: SPDX identifiers and the usual wording of their notices.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, under the MIT License"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "This program is licensed under the GNU Affero General Public License, version 3"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license, the 3-clause BSD License"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0, Creative Commons Attribution 4.0 International License"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC0-1.0", "Dedicated to the public domain under the CC0 1.0 Universal License"),
]

#: Every notice above, and any line that could resemble one, has a word like this.
_SIGNAL = r"(?i)licen[cs]|copyright|creative commons|public domain|spdx"

_WORD = r"[a-z0-9]+(?:[.-][a-z0-9]+)*"

#: Names of licence files.
_LICENSE_FILE = r"(?i)^(licen[cs]e|copying|notice|unlicense)([-_.].*)?$"


def _words(line: Column) -> Column:
    return F.regexp_extract_all(F.lower(line), F.lit(_WORD), F.lit(0))


def _notice_weights(spark: SparkSession) -> tuple[DataFrame, float]:
    """(notice, license, word, weight, idf) with notice vectors of length 1, and the idf of a word that no notice has."""
    words = spark.createDataFrame(list(enumerate(NOTICES)), "notice int, known struct<license: string, wording: string>")
    counted = words.select("notice", "known.license", F.explode(_words(F.col("known.wording"))).alias("word")).groupBy("notice", "license", "word").count()
    rows = counted.collect()
    seen: dict[str, int] = {}
    for row in rows:
        seen[row["word"]] = seen.get(row["word"], 0) + 1
    idf = {word: log((1 + len(NOTICES)) / (1 + count)) + 1 for word, count in seen.items()}
    lengths: dict[int, float] = {}
    for row in rows:
        lengths[row["notice"]] = lengths.get(row["notice"], 0.0) + (row["count"] * idf[row["word"]]) ** 2
    table = [(r["notice"], r["license"], r["word"], r["count"] * idf[r["word"]] / sqrt(lengths[r["notice"]]), idf[r["word"]]) for r in rows]
    return spark.createDataFrame(table, "notice int, license string, word string, weight double, idf double"), log(1 + len(NOTICES)) + 1


def notices(files: DataFrame, threshold: float = 0.7) -> DataFrame:
    """row, license and similarity of the best notice in each row of ``files`` (row, text) that has one.

    A tie goes to the licence whose identifier sorts first.
    """
    weights, unseen = _notice_weights(files.sparkSession)
    lines = files.where(F.col("text").rlike(_SIGNAL)).select("row", F.posexplode(F.split("text", r"\R")).alias("line", "content"))
    counted = lines.where(F.col("content").rlike(_SIGNAL)).select("row", "line", F.explode(_words(F.col("content"))).alias("word")).groupBy("row", "line", "word").count()
    idf = F.broadcast(weights.select("word", "idf").distinct())
    weighed = counted.join(idf, "word", "left").withColumn("weight_here", F.col("count") * F.coalesce("idf", F.lit(unseen))).drop("idf")
    vectors = weighed.groupBy("row", "line").agg(
        F.sqrt(F.sum(F.col("weight_here") ** 2)).alias("length"),
        F.collect_list(F.struct("word", "weight_here")).alias("words"),
    )
    spread = vectors.select("row", "line", "length", F.explode("words").alias("part")).select("row", "line", "length", "part.*")
    products = spread.join(F.broadcast(weights.drop("idf")), "word").groupBy("row", "line", "notice", "license", "length").agg(F.sum(F.col("weight_here") * F.col("weight")).alias("product"))
    similar = products.select("row", "license", F.least(F.lit(1.0), F.round(F.col("product") / F.col("length"), 9)).alias("similarity")).where(F.col("similarity") >= threshold)
    best = similar.groupBy("row").agg(F.min(F.struct((-F.col("similarity")).alias("order"), "license")).alias("best"))
    return best.select("row", "best.license", (-F.col("best.order")).alias("similarity"))


def _directory(path: Column) -> Column:
    return F.regexp_replace(path, r"/?[^/]*$", "")


def scan_licenses(files: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The licence of every row of ``files`` (doc_id, path, text).

    ``origin`` is ``notice`` for a notice in the file itself, ``directory``
    for a licence inherited from ``license_directory``, and NULL without a
    licence. Where a directory has several licence files the best match
    counts. NULL and empty texts have no notice; a NULL path inherits nothing.
    Repeated rows each give a result.
    """
    files = files.select("doc_id", "path", "text", F.monotonically_increasing_id().alias("row"))
    narrow = files.select("row", "doc_id", "path", F.when(F.col("text").rlike(_SIGNAL), F.col("text")).alias("text"))
    kept = stored(narrow, "license-files")
    own = stored(notices(kept.where("text is not null").select("row", "text"), threshold), "license-notices")
    marked = kept.select("row", "doc_id", "path", _directory(F.col("path")).alias("directory")).join(own, "row", "left")

    is_license_file = F.regexp_extract("path", r"([^/]*)$", 1).rlike(_LICENSE_FILE)
    licensed = marked.where(is_license_file & F.col("license").isNotNull()).groupBy("directory").agg(F.min(F.struct((-F.col("similarity")).alias("order"), "license")).alias("best"))
    licensed = licensed.select(F.col("directory").alias("above"), F.col("best.license").alias("inherited"))

    # Every directory is looked up once, however many files it holds.
    steps = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda depth: F.struct(depth.alias("depth"), F.array_join(F.slice(steps, F.lit(1), depth), "/").alias("above")))
    ancestors = marked.select("directory").where("directory is not null").distinct().select("directory", F.explode(above).alias("step")).select("directory", "step.*")
    nearest = ancestors.join(licensed, "above").groupBy("directory").agg(F.max(F.struct("depth", "above", "inherited")).alias("nearest"))
    joined = marked.join(nearest, "directory", "left")
    return joined.select(
        "doc_id",
        "path",
        F.coalesce("license", "nearest.inherited").alias("license"),
        F.when(F.col("license").isNotNull(), "notice").when(F.col("nearest").isNotNull(), "directory").alias("origin"),
        "similarity",
        F.when(F.col("license").isNull(), F.col("nearest.above")).alias("license_directory"),
    )
