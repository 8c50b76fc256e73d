"""Find licence notices in documents.

Every sentence, every line, and every group of neighbouring lines that a wrapped notice may take up, is a paragraph. It is
classified by a logistic regression over the words and word pairs that licence notices use. It is trained on the notices
below, on parts of them, on short ones made from the licences' names, and on every line and sentence of the corpus that it
will be asked about and that holds no notice. These form the class ``unknown``, and all of them calibrate the cut-off that a
family's probability must pass. A family is reported when it passes and when one of its notices is really there: a long one
is compared word pair by word pair, a short one by the licence's name beside a word such as "license".

Only DataFrame functions and MLlib are used.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescast.llm.common import cut_lineage

UNKNOWN = "unknown"
#: Customary notices of each licence family.
NOTICES = {
    "Apache": [
        "Licensed under the Apache License, Version 2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License",
        "Released under the Apache 2.0 license",
    ],
    "MIT": [
        "Released under the MIT License",
        "Licensed under the MIT license",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "BSD": [
        "Licensed under the BSD 3-Clause License",
        "Use of this source code is governed by a BSD-style license",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ],
    "ISC": [
        "Licensed under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    ],
    "GPL": [
        "Licensed under the GNU General Public License, version 3",
        "You can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "Released under the GPL v3",
    ],
    "LGPL": [
        "Licensed under the GNU Lesser General Public License",
        "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
        "Released under the LGPL",
    ],
    "AGPL": [
        "Licensed under the GNU Affero General Public License",
        "You can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
        "Released under the AGPL",
    ],
    "MPL": [
        "Licensed under the Mozilla Public License, version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ],
    "CC-BY": ["Licensed under CC BY 4.0", "Licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA": ["Licensed under CC BY-SA 4.0", "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC": ["Licensed under CC BY-NC 4.0", "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-ND": ["Licensed under CC BY-ND 4.0", "Licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "CC-BY-NC-SA": ["Licensed under CC BY-NC-SA 4.0", "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"],
    "CC-BY-NC-ND": ["Licensed under CC BY-NC-ND 4.0", "Licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"],
    "CC0": ["Dedicated to the public domain under CC0 1.0", "Creative Commons CC0 1.0 Universal Public Domain Dedication"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
    "Proprietary": ["All rights reserved", "No part of this publication may be reproduced without the prior written permission of the publisher"],
}
#: Names under which short notices mention the families. A version may follow.
NAMES = {
    "Apache": ["Apache", "Apache Software"], "MIT": ["MIT", "Expat"], "ISC": ["ISC"], "MPL": ["MPL", "Mozilla Public"],
    "BSD": ["BSD", "BSD 2-Clause", "BSD 3-Clause", "New BSD", "Simplified BSD"], "GPL": ["GPL", "GNU GPL", "GNU General Public"],
    "LGPL": ["LGPL", "GNU LGPL", "GNU Lesser General Public"], "AGPL": ["AGPL", "GNU AGPL", "GNU Affero General Public"],
    "CC-BY": ["CC BY", "Creative Commons Attribution"], "CC-BY-SA": ["CC BY-SA", "Creative Commons Attribution-ShareAlike"],
    "CC-BY-NC": ["CC BY-NC", "Creative Commons Attribution-NonCommercial"], "CC-BY-ND": ["CC BY-ND", "Creative Commons Attribution-NoDerivatives"],
    "CC-BY-NC-SA": ["CC BY-NC-SA", "Creative Commons Attribution-NonCommercial-ShareAlike"],
    "CC-BY-NC-ND": ["CC BY-NC-ND", "Creative Commons Attribution-NonCommercial-NoDerivatives"], "CC0": ["CC0"], "Unlicense": ["Unlicense"],
}
#: How short notices put a name.
FRAMES = (
    "{} License", "{} 2.0 License", "License: {}", "License: {} 3.0", "SPDX-License-Identifier: {}", "SPDX-License-Identifier: {}-2.0-or-later",
    "This work is licensed under {}", "Distributed under the {} v2", "Released under the terms of the {} license", "Available under {} 4.0",
    "{} licensed", "License: {}v2", "{}v3 license",
)
#: Sentences that use the same words without being a notice.
LOOKALIKES = [
    "She renewed the license of the car under a new name", "The public library is free of charge for any person",
    "The general terms of the contract are subject to permission", "He published the source of the story in this version",
    "The right of way is reserved for the bus", "The software foundation met in public",
]
#: One in so many ordinary paragraphs may pass the cut-off, and the share of a notice's word pairs that must be present.
FALSE_ALARMS, LEAST_MATCH = 1_000, 0.75
#: Words of the longest notice.
LONGEST = max(len(re.findall("[a-z0-9]+", n.lower())) for notices in NOTICES.values() for n in notices)


def _short_notice(family: str) -> str:
    """Pattern of lower-case text that names the family beside a word that speaks of licences."""
    gap, version = "[^a-z0-9]+", r"(?:[^a-z0-9]*(?:v|version)?[^a-z0-9]*[0-9]+(?:[.][0-9]+)*)?"
    names = "|".join(gap.join(re.findall("[a-z0-9]+", n.lower())) for n in sorted(NAMES[family], key=len, reverse=True))
    offered = f"(?:available|released|distributed|published|provided|offered|shared|domain|is|are){gap}under"
    lead = f"(?:licen[cs]e[ds]?|identifier|{offered}){gap}(?:(?:under|the|terms|of|an?|is|to){gap})*"
    ends = f"(?![a-z0-9])(?!{gap}(?:sa|nc|nd|share|sharealike|noncommercial|noderivatives)(?![a-z]))"
    return f"(?<![a-z0-9])(?:{lead}(?:{names}){version}{ends}|(?:{names}){version}{ends}{gap}(?:international{gap})?licen[cs]e)"


def _with_terms(paragraphs: DataFrame) -> DataFrame:
    """Adds ``pairs`` (neighbouring words of ``text``) and ``terms`` (words and pairs)."""
    words = F.filter(F.split(F.lower("text"), "[^a-z0-9]+"), lambda w: w != "")
    pairs = F.array_compact(F.zip_with("words", F.slice("words", 2, F.size("words")), lambda a, b: F.concat(a, F.lit(" "), b)))
    return paragraphs.withColumn("words", words).withColumn("pairs", pairs).withColumn("terms", F.concat("words", "pairs")).drop("words")


def _notices(spark: SparkSession) -> DataFrame:
    rows = [(family, notice) for family, notices in NOTICES.items() for notice in notices]
    return _with_terms(spark.createDataFrame(rows, "family string, text string")).select("family", "text", "terms", F.array_distinct("pairs").alias("notice"))


def _telling_words() -> list[str]:
    """Words of which every text that holds enough of a notice's word pairs has at least one."""
    chosen: set[str] = set()
    for notice in (n for notices in NOTICES.values() for n in notices):
        words = re.findall("[a-z0-9]+", notice.lower())
        pairs = set(zip(words, words[1:]))
        for word in sorted(set(words), key=lambda w: (-len(w), w)):
            if sum(not chosen & set(p) for p in pairs) < LEAST_MATCH * len(pairs):
                break
            chosen.add(word)
    return sorted(chosen)


def _groups(docs: DataFrame) -> DataFrame:
    """(row, doc_id, line, lines, text) of every line and every group of lines, without a blank one, that may hold a notice."""
    named = sorted({re.findall("[a-z0-9]+", n.lower())[0] for names in NAMES.values() for n in names})
    telling = F.lower("text").rlike(
        f"(?<![a-z0-9])(?:(?:{'|'.join(_telling_words())})(?![a-z0-9])|licen[cs]e|under (?:the )?(?:{'|'.join(named)})(?![a-z]))")
    row = Window.partitionBy("row").orderBy("line")
    lines = docs.filter(telling).withColumn("row", F.monotonically_increasing_id()).select(
        "row", "doc_id", F.posexplode(F.split("text", "\n", -1)).alias("line", "text"))
    # few bytes but much to search: without a number of its own, Spark would gather the lines in a few tasks
    lines = lines.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "row")
    lines = lines.withColumn("block", F.sum((F.trim("text") == "").cast("int")).over(row)).filter(F.trim("text") != "")
    block = Window.partitionBy("row", "block").orderBy("line")
    words = F.size(F.filter(F.split(F.lower("text"), "[^a-z0-9]+"), lambda w: w != ""))
    lines = lines.withColumn("end", F.sum(words).over(block)).withColumn("start", F.col("end") - words)
    ahead = F.collect_list(F.struct("start", "text")).over(block.rowsBetween(0, LONGEST - 1))
    lines = lines.withColumn("ahead", ahead).withColumn("ahead", F.filter("ahead", lambda x: x["start"] < F.col("end") + LONGEST)["text"])
    groups = lines.select("row", "doc_id", "line", "ahead", F.explode(F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("ahead")))).alias("lines"))
    text = F.array_join(F.slice("ahead", 1, F.col("lines")), "\n")
    sentences = F.when(F.col("lines") == 1, F.split(text, r"(?<=[.!?;])\s+")).otherwise(F.array().cast("array<string>"))
    texts = F.explode(F.array_distinct(F.concat(F.array(text), sentences)))
    return groups.select("row", "doc_id", "line", "lines", texts.alias("text")).filter(telling)


def ordinary_paragraphs(docs: DataFrame, notices: DataFrame) -> DataFrame:
    """Every different line and sentence of ``docs`` that may hold a notice but is not even a part of one, with its terms."""
    asked = _groups(docs)
    held = F.broadcast(notices.select("notice").distinct())  # as many rows as there are notices
    noticed = F.size(F.array_intersect("pairs", "notice")) >= 0.5 * F.size("notice")
    wrapped = _with_terms(asked.filter("lines > 1").select("text")).join(held, noticed, "left_semi")
    wrapped = wrapped.select(F.explode(F.split("text", "\n")).alias("text")).distinct()
    ordinary = asked.filter("lines = 1").select("text").distinct().join(wrapped, "text", "left_anti")
    named = F.lower("text").rlike("|".join(map(_short_notice, NAMES)))
    return _with_terms(ordinary.filter(~named)).join(held, noticed, "left_anti")


class LicenceClassifier:
    """Logistic regression over the terms of the notices, with the cut-off that ordinary paragraphs give."""

    def __init__(self, docs: DataFrame):
        spark = docs.sparkSession
        self.notices = cut_lineage(_notices(spark))
        self.families = [*NOTICES, UNKNOWN]
        short = [(f, frame.format(n)) for f, names in NAMES.items() for n in names for frame in FRAMES]
        short = cut_lineage(_with_terms(spark.createDataFrame(short, "family string, text string")).select("family", "terms"))
        terms = sorted(r[0] for r in self.notices.select("terms").union(short.select("terms")).select(F.explode("terms")).distinct().collect())
        self.vectors = CountVectorizerModel.from_vocabulary(terms, inputCol="terms", outputCol="features")
        self.vectors.setBinary(True)

        number = F.create_map(*[F.lit(x) for i, f in enumerate(self.families) for x in (f, float(i))])
        ordinary = cut_lineage(self.vectors.transform(ordinary_paragraphs(docs, self.notices)).select("features"))

        lookalikes = _with_terms(spark.createDataFrame([(t,) for t in LOOKALIKES], "text string"))
        half = F.ceil(F.size("terms") / 2).cast("int")
        parts = self.notices.select("family", F.explode(F.array("terms", "terms", F.slice("terms", 1, half))).alias("terms"))
        parts = parts.union(short)
        made = parts.union(lookalikes.select(F.lit(UNKNOWN), "terms"))
        rows = self.vectors.transform(made).select("family", "features").union(ordinary.select(F.lit(UNKNOWN), "features"))
        rows = rows.withColumn("label", number[F.col("family")])
        # all classes weigh the same
        rows = rows.join(F.broadcast(rows.groupBy("label").agg((1 / F.count("*")).alias("weight"))), "label")
        # dealt out anew, so that every iteration reads few partitions of a small corpus and many of a large one
        rows = cut_lineage(rows.select("features", "label", "weight").repartition("features"))
        self.model = LogisticRegression(regParam=1e-3, maxIter=60, weightCol="weight", family="multinomial").fit(rows)
        # rounded up, the scores have few values, however many paragraphs there are
        alarm = F.when(F.col("family") != UNKNOWN, F.ceil(F.col("score") * 10_000) / 10_000).otherwise(0.0)
        self.cut_off = max(0.5, self._judged(ordinary).agg(F.percentile(alarm, 1 - 1 / FALSE_ALARMS)).first()[0] or 0.0)

    def _judged(self, paragraphs: DataFrame) -> DataFrame:
        """Replaces ``features`` by the likeliest ``family`` and its probability ``score``."""
        names = F.array(*map(F.lit, self.families))
        rows = self.model.transform(paragraphs)
        return rows.withColumn("family", names[F.col("prediction").cast("int")]).withColumn("score", F.array_max(vector_to_array("probability"))).drop(
            "features", "rawPrediction", "probability", "prediction")

    def find(self, paragraphs: DataFrame) -> DataFrame:
        """Paragraphs with a licence notice: family, score and the share of the notice's word pairs found (1 for a name)."""
        likely = self._judged(self.vectors.transform(_with_terms(paragraphs))).filter((F.col("family") != UNKNOWN) & (F.col("score") >= self.cut_off))
        own = F.broadcast(self.notices.groupBy("family").agg(F.collect_list("notice").alias("notices")))  # one row for each family
        match = F.array_max(F.transform("notices", lambda n: F.size(F.array_intersect("pairs", n)) / F.size(n)))
        for family in NAMES:
            match = F.when((F.col("family") == family) & F.lower("text").rlike(_short_notice(family)), F.lit(1.0)).otherwise(match)
        return likely.join(own, "family").withColumn("match", match).filter(F.col("match") >= LEAST_MATCH).drop("pairs", "terms", "notices")


def document_licences(docs: DataFrame) -> DataFrame:
    """Licence families of every document, and the paragraphs that name them (line, family, score, match, text).

    ``line`` is a paragraph's first line. Of overlapping paragraphs that name the same family, the best match is given,
    and of equal ones the shortest.
    Both are empty for documents without a notice. Rows that share a doc_id are reported together; a null doc_id gets
    no notices.
    """
    found = LicenceClassifier(docs).find(_groups(docs))
    best_first = F.array_sort(F.collect_list(F.struct((-F.col("match")).alias("order"), "lines", "line", "family", "score", "match", "text")))
    overlap = lambda a, b: (a["family"] == b["family"]) & (a["line"] < b["line"] + b["lines"]) & (b["line"] < a["line"] + a["lines"])
    of_doc = found.groupBy("row", "doc_id").agg(best_first.alias("found"))
    kept = F.aggregate("found", F.filter("found", lambda _: F.lit(False)), lambda kept, x: F.when(F.exists(kept, lambda k: overlap(k, x)), kept).otherwise(F.concat(kept, F.array(x))))
    of_doc = of_doc.select("doc_id", F.explode(kept).alias("n")).select("doc_id", "n.*")
    of_doc = of_doc.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("line", "family", "score", "match", "text"))).alias("notices"))
    joined = docs.select("doc_id").join(of_doc, "doc_id", "left")
    notices = F.coalesce("notices", F.filter(F.array(F.struct(
        F.lit(0).alias("line"), F.lit("").alias("family"), F.lit(0.0).alias("score"), F.lit(0.0).alias("match"), F.lit("").alias("text"))), lambda _: F.lit(False)))
    return joined.select("doc_id", F.array_sort(F.array_distinct(notices["family"])).alias("families"), notices.alias("notices"))
