"""Recognise licences from the sentences of a text."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Known sentences of licence notices and texts, by identifier.
SENTENCES = {
    "mit-notice": "Released under the MIT License.",
    "mit-notice-2": "Licensed under the MIT License.",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                 "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
                 "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
                 "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or substantial "
                     "portions of the Software.",
    "apache2-notice": "Licensed under the Apache License, Version 2.0.",
    "apache2-grant": "Licensed under the Apache License, Version 2.0 (the \"License\");",
    "apache2-use": "you may not use this file except in compliance with the License.",
    "gpl2-notice": "This work is licensed under the GNU General Public License, version 2.",
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
                 "the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
                  "following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
                  "following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
                 "products derived from this software without specific prior written permission.",
    "mpl2-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
                 "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "isc-grant-2": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby "
                   "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "cc-by-notice": "Licensed under CC BY 4.0.",
    "cc-by-sa-notice": "Licensed under CC BY-SA 4.0.",
    "cc-by-nc-notice": "Licensed under CC BY-NC 4.0.",
}

# Licences and the sentences that state them, in order. A longer rule takes the place of a shorter one inside it.
RULES = (
    ("MIT", ("mit-notice",)),
    ("MIT", ("mit-notice-2",)),
    ("MIT", ("mit-grant", "mit-condition")),
    ("Apache-2.0", ("apache2-notice",)),
    ("Apache-2.0", ("apache2-grant", "apache2-use")),
    ("GPL-2.0", ("gpl2-notice",)),
    ("GPL-3.0", ("gpl3-notice",)),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("MPL-2.0", ("mpl2-notice",)),
    ("ISC", ("isc-grant",)),
    ("ISC", ("isc-grant-2",)),
    ("CC-BY-4.0", ("cc-by-notice",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-notice",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-notice",)),
)

# The GNU licences share the wording of their file headers.
for _licence, _title, _version in (
    ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.0", "Library General", "2"),
    ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3"),
):
    for _work in ("program", "library"):
        for _mark in (",", ";"):
            _grant = (f"This {_work} is free software: you can redistribute it and/or modify it under the terms of the GNU {_title} "
                      f"Public License as published by the Free Software Foundation{_mark}")
            for _name, _range in (
                (f"{_licence}-or-later", f"either version {_version} of the License, or (at your option) any later version."),
                (_licence, f"version {_version} of the License."), (_licence, f"version {_version}."),
            ):
                _id = f"gnu-grant-{len(SENTENCES)}"
                SENTENCES[_id] = f"{_grant} {_range}"
                RULES += ((_name, (_id,)),)

# Long sentences run over line ends; notices often stand on a line of their own. So texts are cut both ways. Lines of
# comment marks alone part paragraphs like empty ones.
CUTS = (r"(?<=[.:;!?])\s+|\n[\s#*/;%!-]*\n", r"\n")


def normalised(sentence: Column) -> Column:
    """Words and digits in lower case, with one space between them."""
    return F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))


def _pieces(sentences: dict[str, str]) -> tuple[list[tuple[int, str, str]], dict[str, str]]:
    """Known sentences cut like the texts: (cut, piece, mark) of each piece, and the marks that spell each sentence."""
    marks: dict[tuple[int, str], str] = {}
    rows, spelled = [], {}
    for number, cut in enumerate(CUTS):
        for name, sentence in sentences.items():
            spelling = ""
            for piece in re.split(cut, sentence):
                key = number, " ".join(re.findall(r"[^\W_]+", piece.lower()))
                if key not in marks:
                    marks[key] = f"<#{len(marks)}>"
                    rows.append((number, piece, marks[key]))
                spelling += marks[key]
            spelled.setdefault(spelling, f"<{name}>")
    return rows, spelled


def recognise_licenses(docs: DataFrame, sentences: dict[str, str] | None = None,
                       rules: tuple[tuple[str, tuple[str, ...]], ...] = RULES) -> DataFrame:
    """Documents that state a licence: doc_id, licenses (sorted names) and sentence_ids in text order.

    A licence is found where its known sentences follow one another, other text between them allowed only if it
    holds no known sentence. Sentences compare without case, punctuation and line breaks. Documents without
    known sentences, with null or with empty text give no row; rows that repeat an id are read as one document.
    """
    rows, spelled = _pieces(sentences or SENTENCES)
    known = docs.sparkSession.createDataFrame(rows, "_cut int, sentence string, _mark string")
    known = known.select("_cut", "_mark", normalised(F.col("sentence")).alias("_sentence"))
    cuts = docs.select("doc_id", F.posexplode(F.array(*[F.split("text", cut) for cut in CUTS])).alias("_cut", "_pieces"))
    pieces = cuts.select("doc_id", "_cut", F.posexplode("_pieces").alias("_at", "_piece"))
    # the known sentences are a constant of this module or an argument, so small
    found = pieces.select("doc_id", "_cut", "_at", normalised(F.col("_piece")).alias("_sentence")).join(
        F.broadcast(known), ["_cut", "_sentence"])
    ordered = found.groupBy("doc_id", "_cut").agg(F.sort_array(F.collect_list(F.struct("_at", "_mark"))).alias("_found"))
    longest_first = sorted(spelled.items(), key=lambda pair: -pair[0].count("<"))
    spellings = F.array(*[F.struct(F.lit(marks).alias("marks"), F.lit(name).alias("name")) for marks, name in longest_first])
    named = F.aggregate(spellings, F.array_join("_found._mark", ""), lambda text, s: F.replace(text, s["marks"], s["name"]))
    ordered = ordered.select("doc_id", "_cut", F.regexp_replace(named, "<#[0-9]+>", "").alias("_chain")).filter("_chain != ''")
    matches = []
    for name, rule in rules:
        text = "".join(f"<{s}>" for s in rule)
        longer = ["".join(f"<{s}>" for s in r) for _, r in rules if len(r) > len(rule)]
        rest = F.col("_chain")
        for other in longer:
            if text in other:
                rest = F.replace(rest, F.lit(other), F.lit("<>"))
        matches.append(F.when(F.contains(rest, F.lit(text)), F.lit(name)))
    stated = ordered.withColumn("_names", F.array_compact(F.array(*matches))).filter(F.size("_names") > 0)
    stated = stated.withColumn("sentence_ids", F.regexp_extract_all("_chain", F.lit("<([^>]+)>"), F.lit(1)))
    return stated.groupBy("doc_id").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("_names")))).alias("licenses"),
        F.min_by("sentence_ids", "_cut").alias("sentence_ids"))
