"""Find licence notices in documents by their likeness to licence templates."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Dice coefficient from which a passage counts as a template's notice.
LIKENESS = 0.8

_TITLES = {
    "GPL-2.0": "GNU General Public License, version 2",
    "LGPL-2.1": "GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "GNU Lesser General Public License, version 3",
    "AGPL-3.0": "GNU Affero General Public License, version 3",
    "MPL-2.0": "Mozilla Public License, version 2.0",
    "EPL-1.0": "Eclipse Public License, version 1.0",
    "EPL-2.0": "Eclipse Public License, version 2.0",
    "BSD-2-Clause": "BSD 2-Clause License",
    "BSD-3-Clause": "BSD 3-Clause License",
    "ISC": "ISC License",
    "Artistic-2.0": "Artistic License 2.0",
}
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CC_VERSIONS = {"4.0": "International", "3.0": "Unported"}
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution. "
)

#: Common wordings of public licence notices.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
    ),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    (
        "GPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ),
    (
        "BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:",
    ),
    (
        "GPL-2.0",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
        "option) any later version.",
    ),
    (
        "GPL-2.0",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License version 2 as published by the Free Software Foundation.",
    ),
    (
        "LGPL-2.0",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Library "
        "General Public License as published by the Free Software Foundation; either version 2 of the License, or (at "
        "your option) any later version.",
    ),
    (
        "LGPL-2.1",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at "
        "your option) any later version.",
    ),
    (
        "LGPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
        "your option) any later version.",
    ),
    (
        "AGPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
        "your option) any later version.",
    ),
    (
        "GFDL-1.3",
        "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
        "Documentation License, Version 1.3 or any later version published by the Free Software Foundation;",
    ),
    (
        "GFDL-1.2",
        "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
        "Documentation License, Version 1.2 or any later version published by the Free Software Foundation;",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    (
        "MPL-1.1",
        "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not "
        "use this file except in compliance with the License.",
    ),
    (
        "BSD-2-Clause",
        _BSD + "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\"",
    ),
    (
        "BSD-3-Clause",
        _BSD + "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "0BSD",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted.",
    ),
    (
        "EPL-2.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
        "2.0 which is available at https://www.eclipse.org/legal/epl-2.0/",
    ),
    (
        "EPL-1.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
        "v1.0 which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html",
    ),
    (
        "CC0-1.0",
        "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights "
        "to this software to the public domain worldwide.",
    ),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    (
        "Zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
        "alter it and redistribute it freely, subject to the following restrictions:",
    ),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    *((name, f"This work is licensed under the {title}.") for name, title in _TITLES.items()),
    *((name, f"Licensed under the {title}.") for name, title in _TITLES.items()),
    *((f"CC-{kind}-{version}", f"Licensed under CC {kind} {version}.") for kind in _CREATIVE_COMMONS for version in _CC_VERSIONS),
    *(
        (f"CC-{kind}-{version}", f"This work is licensed under a Creative Commons {title} {version} {scope} License.")
        for kind, title in _CREATIVE_COMMONS.items()
        for version, scope in _CC_VERSIONS.items()
    ),
]
# The one-line tag of source files, for every licence above.
TEMPLATES += [(name, f"SPDX-License-Identifier: {name}") for name in sorted({name for name, _ in TEMPLATES})]


def _normalised(text: Column) -> Column:
    """Lower-case words with one space or line break between them, punctuation left out.

    Lines of punctuation and white space alone are blank, and so are CRLF line ends.
    """
    text = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n]+", " ")
    return F.btrim(F.replace(F.replace(text, F.lit(" \n"), F.lit("\n")), F.lit("\n "), F.lit("\n")), F.lit(" \n"))


def _pairs(words: Column) -> Column:
    """Each word joined with the next."""
    after = F.slice(words, 2, F.size(words))
    return F.zip_with(F.slice(words, 1, F.size(words) - 1), after, lambda a, b: F.concat(a, F.lit(" "), b))


def _places(values: Column, wanted) -> Column:
    """Indexes at which ``wanted`` of value and index holds."""
    return F.filter(F.transform(values, lambda x, i: F.when(wanted(x, i), i)), lambda i: i.isNotNull())


def _stretch(key: Column, start: Column, size: Column) -> Column:
    return F.struct(key.cast("int").alias("key"), start.cast("int").alias("start"), size.cast("int").alias("size"))


def _passages(words: Column, mark: str) -> Column:
    """Stretches between words that start with ``mark``, with key 0."""
    starts = _places(words, lambda w, i: (i == 0) | w.startswith(mark))
    ends = F.concat(F.slice(starts, 2, F.size(starts)), F.array(F.size(words)))
    return F.zip_with(starts, ends, lambda a, b: _stretch(F.lit(0), a, b - a - 1))


def licence_notices(docs: DataFrame, templates=TEMPLATES, likeness: float = LIKENESS) -> DataFrame:
    """Find in each document (``doc_id``, ``text``) the passages that match a licence template.

    Passages are the lines of a text, its paragraphs between blank lines, and, whatever the line
    breaks, stretches as long as a template that have one of its telling pairs in the same place.
    Two passages are alike by the Dice coefficient of their different pairs of neighbouring words:
    twice the pairs in both, divided by the pairs of each. It can reach ``likeness`` only if both have about as many
    pairs, so a line or paragraph meets only the templates that fit its size. Of matches that overlap,
    the one that shares most pairs with its template counts.
    Returns one row a document: ``doc_id``, ``licences`` (names, sorted; empty without a notice,
    as for NULL), ``n_notices`` (different matching passages) and ``likeness`` (of the best one, or NULL).
    """
    spark = docs.sparkSession
    reach = likeness / (2 - likeness)
    known = spark.createDataFrame(templates, "licence string, wording string").select(
        "licence", _pairs(F.split(_normalised(F.col("wording")), " ")).alias("expected")
    )
    # Keys are numbers of different pairs for lines and paragraphs, and negative for stretches lined up with one template.
    fitting, anchors = [], {}
    for number, (licence, expected) in enumerate(known.collect(), 1):
        size, different = len(expected), len(set(expected))
        sizes = range(math.ceil(different * reach - 1e-9), math.floor(different / reach + 1e-9) + 1)
        fitting += [(key, licence, sorted(set(expected))) for key in (-number, *sizes)]
        # A like passage has at least the share ``reach`` of a template's pairs, so it cannot lack all of
        # any larger share than the rest. The longest pairs make that share, as they are the rarest.
        by_length = sorted(enumerate(expected), key=lambda place: (-len(place[1]), place[1]))
        for offset, pair in by_length[: int(size * (1 - reach) + 1e-9) + 1]:
            anchors.setdefault(pair, []).append(F.struct(*map(F.lit, (-number, offset, size))))
    least = min(key for key, *_ in fitting if key > 0)
    fitting = spark.createDataFrame(fitting, "key int, licence string, expected array<string>")
    telling = F.array(*map(F.lit, anchors))
    anchors = F.map_from_arrays(telling, F.array(*(F.array(*places) for places in anchors.values())))

    def lined_up(pair: Column) -> Column:
        def at(i: Column) -> Column:
            return F.transform(
                anchors[pair],
                lambda a: _stretch(a["col1"], F.greatest(i - a["col2"], F.lit(0)), a["col3"] + F.least(i - a["col2"], F.lit(0))),
            )

        return F.flatten(F.transform(_places(F.col("pairs"), lambda x, _: x == pair), at))

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    clean = docs.select("doc_id", _normalised(F.col("text")).alias("text"))
    told = clean.withColumn("pairs", _pairs(F.split(F.regexp_replace("text", "\n+", " "), " "))).where(F.arrays_overlap("pairs", telling))
    words = F.split(F.regexp_replace("text", "(\n+)", " $1"), " ")
    passages = F.filter(F.concat(_passages(words, "\n"), _passages(words, "\n\n")), lambda p: p["size"] >= least)
    stretches = F.flatten(F.transform(F.array_intersect("pairs", telling), lined_up))
    matches = (
        told.select("doc_id", "pairs", F.array_distinct(F.concat(passages, stretches)).alias("places"))
        .select("doc_id", F.explode(F.transform("places", lambda p: F.struct(p["key"], p["start"], p["size"], F.slice("pairs", p["start"] + 1, p["size"]).alias("own")))).alias("p"))
        .select("doc_id", "p.*")
        .where(F.arrays_overlap("own", telling))
        .withColumn("own", F.array_distinct("own"))
        .withColumn("key", F.when(F.col("key") < 0, F.col("key")).otherwise(F.size("own")))
        .join(F.broadcast(fitting), "key")
        .withColumn("shared", F.size(F.array_intersect("own", "expected")))
        .withColumn("alike", 2 * F.col("shared") / (F.size("own") + F.size("expected")))
        .where(F.col("alike") >= likeness)
        .select("doc_id", F.struct("shared", "alike", "licence", "start", (F.col("start") + F.col("size")).alias("end"), F.xxhash64("own").alias("passage")).alias("match"))
    )
    best_first = F.sort_array(F.collect_set("match"), asc=False)
    apart = F.aggregate(
        "matches",
        F.slice("matches", 1, 0),
        lambda kept, m: F.when(F.exists(kept, lambda k: (k["start"] < m["end"]) & (m["start"] < k["end"])), kept).otherwise(F.array_append(kept, m)),
    )
    found = matches.groupBy("doc_id").agg(best_first.alias("matches")).select("doc_id", apart.alias("kept")).select(
        "doc_id",
        F.array_sort(F.array_distinct("kept.licence")).alias("licences"),
        F.size(F.array_distinct("kept.passage")).cast("long").alias("n_notices"),
        F.array_max("kept.alike").alias("likeness"),
    )
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id",
        F.coalesce("licences", F.array().cast("array<string>")).alias("licences"),
        F.coalesce("n_notices", F.lit(0)).alias("n_notices"),
        "likeness",
    )


def document_licences(spark, tables: str) -> DataFrame:
    """The licence notices in all documents of ``tables``."""
    return licence_notices(spark.read.parquet(f"{tables}/documents.parquet"))
