"""Find licence notices in text by the Dice coefficient of word bigrams.

Lines and paragraphs are normalised (lower case, words only) and compared with the templates below.  The Dice
coefficient of sets of a and b bigrams is at most 2 min(a, b) / (a + b), so a template is compared only with
texts whose size allows the limit.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import math
import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.common import let, table

# Notices that authors put in their works, by SPDX licence identifier.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
]
LIMIT = 0.8
FOUND = "array<struct<dice:double,license:string,notice:string>>"


def _bigrams(text: str) -> list[str]:
    words = re.findall(r"[a-z0-9]+", text.lower())
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def _bigram_set(text: Column) -> Column:
    def pairs(words: Column) -> Column:
        n = F.greatest(F.size(words) - 1, F.lit(0))
        return F.array_distinct(F.zip_with(F.slice(words, F.lit(1), n), F.slice(words, F.lit(2), n), lambda a, b: F.concat_ws(" ", a, b)))

    return let(F.array_remove(F.split(F.lower(text), "[^a-z0-9]+"), ""), pairs)


def _needles(templates: list[tuple[str, list[str]]], limit: float) -> list[str]:
    """Words of which every text with a match holds one.

    A match shares at least limit / (2 - limit) of a template's bigrams, so it has one of any set that is larger than
    the rest.  The bigrams with the longest words make the set.
    """
    words = set()
    for _, pairs in templates:
        longest = sorted((max(p.split(), key=lambda w: (len(w), w)) for p in pairs), key=lambda w: (-len(w), w))
        words.update(longest[:len(pairs) - math.ceil(len(pairs) * limit / (2 - limit) - 1e-9) + 1])
    return sorted(w for w in words if not any(v != w and v in w for v in words))


def find_licenses(docs: DataFrame, text: str = "text", templates: list[tuple[str, str]] = TEMPLATES, limit: float = LIMIT) -> DataFrame:
    """Add ``licenses``: an array of (dice, license, notice), one for each line or paragraph that matches a template.

    Each notice gets its best template; ties go to the last name.  Repeated notices in a text count once.  Null and
    empty texts have none.  A column named ``licenses`` is replaced.
    """
    known = [(name, _bigrams(body)) for name, body in templates]
    known = [(name, pairs) for name, pairs in known if pairs]
    # A word of a notice is one character at least; a notice much longer than its template is no match.
    longest = max(len(" ".join(pairs)) for _, pairs in known) * 2
    fewest = min(len(pairs) for _, pairs in known) * limit / (2 - limit)
    body = F.coalesce(F.col(text), F.lit(""))
    parts = F.array_distinct(F.concat(F.split(body, r"[\r\n]+"), F.when(body.rlike(r"\n\s*\n"), F.split(body, r"\n\s*\n")).otherwise(F.array(body))))
    parts = F.filter(parts, lambda p: F.length(p).between(2 * fewest, longest))
    named = let(F.lower(body), lambda x: reduce(or_, (x.contains(w) for w in _needles(known, limit))))

    def best(part: Column) -> Column:
        def dice(name: str, pairs: list[str], own: Column) -> Column:
            size = len(pairs)
            fits = F.size(own).between(size * limit / (2 - limit), size * (2 - limit) / limit)
            score = 2.0 * F.size(F.array_intersect(own, F.array(*map(F.lit, pairs)))) / (F.size(own) + size)
            return F.when(fits, F.struct(score.alias("dice"), F.lit(name).alias("license"), part.alias("notice")))

        return let(_bigram_set(part), lambda own: F.array_max(F.array(*[dice(name, pairs, own) for name, pairs in known])))

    return docs.withColumn("licenses", F.when(
        named, F.filter(F.transform(parts, best), lambda x: x["dice"] >= limit).cast(FOUND)).otherwise(F.array().cast(FOUND)))


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in every document, with the Dice coefficient of the closest notice."""
    found = find_licenses(table(spark, data_dir, "documents").select("doc_id", "text"))
    names = F.array_sort(F.array_distinct(F.transform("licenses", lambda x: x["license"])))
    return found.select("doc_id", F.size("licenses").cast("long").alias("n_notices"), names.alias("licenses"),
                        F.array_max(F.transform("licenses", lambda x: x["dice"])).alias("dice"))
