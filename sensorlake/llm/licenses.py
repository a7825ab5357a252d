"""Licences of files: stated in them, or inherited from their folders.

Licence notices are recognised by the cosine between TF-IDF vectors of a
line, or of the whole file, and of known notices.  Words are weighed by how
rare they are in all files.  Only few lines need a vector: whatever a line
says in a notice's most common words alone cannot reach the threshold, so a
line must hold one of its rarer ones.  Common words' weights are known where
the lines are read; the few lines whose rare words decide are joined to theirs.

A file without a notice takes the licence of the nearest folder above it that
has a licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.common import each, settled

#: Short notices and the openings of full texts, by SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("Apache-2.0", "You may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0"),
    ("ISC", "Licensed under the ISC License"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause Simplified License"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("LGPL-2.1", "Licensed under the GNU Lesser General Public License, version 2.1"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software"),
]

#: File names that state the licence of their folder.
LICENCE_FILES = r"(?i)(^|/)(licen[cs]e|copying|unlicense)([.-][^/]*)?$"

WORD = re.compile(r"[^\W_]+")


def words(text: str) -> list[str]:
    return WORD.findall(text.lower())


#: Words that at least one file in so many holds have their weights sent to
#: all tasks.  There are at most so many times a file's distinct words.
COMMON = 100

#: A task hands on its counts when it holds so many words.
HELD_WORDS = 200_000


def document_frequencies(files: DataFrame) -> DataFrame:
    """``(word, n)``: how many of all files hold each word.  The empty word
    stands for the files themselves."""

    def listed(found: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], ["word", "n"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for text in each(batch.column(0)):
                found[""] += 1
                found.update(set(words(text or "")))
                if len(found) >= HELD_WORDS:
                    yield listed(found)
                    found.clear()
        yield listed(found)

    return files.select("text").mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Notices:
    """Known notices as unit vectors.  ``frequencies`` holds at least the
    common words and the notices' own."""

    def __init__(self, notices: list[tuple[str, str]], frequencies: dict[str, int], files: int, threshold: float):
        self.threshold = threshold
        self.weights = {w: math.log((1 + files) / (1 + frequencies.get(w, 0))) + 1 for w in frequencies.keys() | {w for _, notice in notices for w in words(notice)}}
        self.least = math.log((1 + files) / (1 + files / COMMON)) + 1  # any other word weighs more
        self.vectors = [(name, self.unit(Counter(words(notice)))) for name, notice in notices if words(notice)]
        self.telling = {word for _, vector in self.vectors for word in self._telling(vector)}

    def unit(self, counts: Counter) -> dict[str, float]:
        weighed = {w: n * self.weights[w] for w, n in counts.items()}
        size = math.sqrt(sum(x * x for x in weighed.values()))
        return {w: x / size for w, x in weighed.items()}

    def _telling(self, vector: dict[str, float]) -> list[str]:
        """The words of which a text must hold one to reach the threshold:
        those left when the lightest ones, whose length together stays below
        it, are set aside."""
        room, light = self.threshold**2, set()
        for word in sorted(vector, key=lambda w: (vector[w], w)):
            room -= vector[word] ** 2
            if room <= 0:
                break
            light.add(word)
        return [w for w in vector if w not in light]

    def stated(self, text: str | None) -> tuple[str | None, float, list[dict]]:
        """The licence that a line or the whole text states, its cosine, and
        the parts that may state one, depending on their rare words' weights."""
        score, name, undecided = 0.0, None, []
        if not text or self.telling.isdisjoint(words(text)):
            return name, score, undecided
        for part in dict.fromkeys([text, *text.split("\n")]):
            found = Counter(words(part))
            if self.telling.isdisjoint(found):
                continue
            weighed = {w: n * self.weights[w] for w, n in found.items() if w in self.weights}
            product, nearest = max(((sum(x * weighed.get(w, 0.0) for w, x in notice.items()), name) for name, notice in self.vectors), key=lambda s: s[0], default=(0.0, None))
            square = sum(x * x for x in weighed.values())
            rare = [{"word": w, "times": n} for w, n in found.items() if w not in self.weights]
            most = product / math.sqrt(square + sum((r["times"] * self.least) ** 2 for r in rare))
            if rare and most >= self.threshold:
                undecided.append({"name": nearest, "product": product, "square": square, "rare": rare})
            elif most > score:
                score, name = most, nearest
        return name if score >= self.threshold else None, score, undecided


UNDECIDED = "array<struct<name string, product double, square double, rare array<struct<word string, times long>>>>"
UNDECIDED_ARROW = pa.list_(pa.struct({"name": pa.string(), "product": pa.float64(), "square": pa.float64(), "rare": pa.list_(pa.struct({"word": pa.string(), "times": pa.int64()}))}))


def decided(scanned: DataFrame, frequencies: DataFrame, files: int, threshold: float) -> DataFrame:
    """``scanned`` with its undecided parts' cosines worked out."""
    parts = scanned.where(F.size("undecided") > 0).select("row", F.posexplode("undecided").alias("part", "of")).select("row", "part", "of.name", "of.product", "of.square", F.inline("of.rare"))
    weighed = F.col("times") * (F.log((1 + files) / (1 + F.col("n"))) + 1)
    parts = parts.join(frequencies, "word").groupBy("row", "part", "name", "product", "square").agg(F.sum(weighed * weighed).alias("rest"))
    cosine = F.col("product") / F.sqrt(F.col("square") + F.col("rest"))
    best = parts.groupBy("row").agg(F.max(F.struct(cosine.alias("score"), "name")).alias("best"))
    nearer = F.coalesce(F.col("best.score") > F.col("similarity"), F.lit(False))
    own = F.when(nearer, F.when(F.col("best.score") >= threshold, F.col("best.name"))).otherwise(F.col("own"))
    return scanned.join(best, "row", "left").select("path", "folder", own.alias("own"), F.greatest("similarity", "best.score").alias("similarity"))


def scan_licences(files: DataFrame, threshold: float = 0.7, notices: DataFrame | None = None, most_notices: int = 5000) -> DataFrame:
    """``(path, licence, similarity, stated_in)`` for each row of
    ``files(path, text)``.  ``stated_in`` is the path itself, the licence file
    that it inherits from, or null where no licence is found.

    ``notices(licence, text)`` holds the notices to look for instead of the
    usual ones: single lines or full texts, at most ``most_notices``, since
    every task compares with all of them.  Rows with a null or without a word
    are ignored.

    Whole texts are searched.  Null and empty texts state nothing but can
    inherit; a null path cannot.  If a folder has several licence files, the
    first by name counts.  Repeated rows are judged alike; an empty table
    gives no row.  A ``similarity`` below the threshold is an upper bound: rare
    words then weigh as the least rare of them would.
    """
    known = NOTICES
    if notices is not None:
        known = [tuple(r) for r in notices.select("licence", "text").dropna().distinct().orderBy("licence", "text").limit(most_notices + 1).collect()]
        if len(known) > most_notices:
            raise ValueError(f"more than {most_notices} notices")
    vocabulary = sorted({w for _, notice in known for w in words(notice)})
    frequencies = settled(document_frequencies(files))
    total = frequencies.where("word = ''").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    common = frequencies.where((F.col("n") * COMMON >= total) | F.col("word").isin(*vocabulary)).where("word != ''")
    judge = Notices(known, {r["word"]: r["n"] for r in common.collect()}, total, threshold)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [judge.stated(t) for t in each(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([n for n, _, _ in found], pa.string()), pa.array([s for _, s, _ in found], pa.float64()), pa.array([u for _, _, u in found], UNDECIDED_ARROW)], ["path", "own", "similarity", "undecided"])

    scanned = files.select(F.col("path").cast("string"), "text").mapInArrow(judged, f"path string, own string, similarity double, undecided {UNDECIDED}")
    scanned = scanned.withColumn("folder", F.regexp_replace("path", "/?[^/]*$", ""))
    scanned = settled(scanned.withColumn("row", F.monotonically_increasing_id()))
    scanned = settled(decided(scanned, frequencies, total, threshold))

    stating = scanned.where(F.col("own").isNotNull() & F.col("path").rlike(LICENCE_FILES))
    stating = stating.groupBy(F.col("folder").alias("above")).agg(F.min_by(F.struct("own", "path"), "path").alias("from"))
    # each folder once, with all folders above it: the work follows the tree, not the files
    steps = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(steps, 1, n), "/").alias("above")))
    folders = scanned.where("folder is not null").select("folder").distinct().select("folder", F.inline(above))
    nearest = folders.join(stating, "above").groupBy("folder").agg(F.max_by("from", "depth").alias("from"))
    joined = scanned.join(nearest, "folder", "left")
    return joined.select("path", F.coalesce("own", "from.own").alias("licence"), "similarity", F.when(F.col("own").isNotNull(), F.col("path")).otherwise(F.col("from.path")).alias("stated_in"))
