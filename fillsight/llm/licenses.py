"""Licence recognition by known sentences, in DataFrame expressions alone.

Texts are cut into sentences and normalised.  Sentences that licence notices are made of map
to identifiers, and a rule names a licence by the identifiers that follow each other in its
notice.  Only known sentences count, so names and years between them do not matter.

An expression after "SPDX-License-Identifier:" is read as one unit and names each licence in it.

Covered are the identifiers in SPDX_NAMES, and usual notices of MIT, Apache 2.0,
GPL 2 and 3, LGPL 2.1 and 3, AGPL 3, BSD (two and three clauses), MPL 2.0, ISC, the Unlicense,
CC0 and the Creative Commons licences BY, BY-SA and BY-NC 4.0.  Other licences get no row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_BSD_START = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
              "the following conditions are met:")
_BSD_SOURCE = ("Redistributions of source code must retain the above copyright notice, this list of conditions and the "
               "following disclaimer.")
_BSD_BINARY = ("Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
               "following disclaimer in the documentation and/or other materials provided with the distribution.")
_BSD_NAME = ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
             "products derived from this software without specific prior written permission.")

_GNU_3 = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} General Public "
          "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
          "later version.")
_ISC = ("Permission to use, copy, modify, {} distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.")

_GNU = ("GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0")

#: Identifiers recognised after "SPDX-License-Identifier:".
SPDX_NAMES = (
    "MIT", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "MPL-2.0", "ISC", "Unlicense", "CC0-1.0", "CC-BY-4.0", "CC-BY-SA-4.0",
    "CC-BY-NC-4.0", *(f"{name}{suffix}" for name in _GNU
                      for suffix in ("", "-only", "-or-later")))

#: Licence (SPDX identifier) and the sentences of one of its usual notices, in order.
RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("MIT", ("Released under the MIT License.",)),
    ("MIT", ("Licensed under the MIT License.",)),
    ("MIT", ("This project is licensed under the MIT License.",)),
    ("MIT", ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
             "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
             "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
             "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
             "The above copyright notice and this permission notice shall be included in all copies or substantial portions "
             "of the Software.")),
    ("Apache-2.0", ("Licensed under the Apache License, Version 2.0.",)),
    ("Apache-2.0", ("Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                    "compliance with the License.",)),
    ("GPL-3.0", ("This work is licensed under the GNU General Public License, version 3.",)),
    ("GPL-3.0-or-later", ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                          "General Public License as published by the Free Software Foundation, either version 3 of the "
                          "License, or (at your option) any later version.",)),
    ("GPL-2.0-or-later", ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
                          "General Public License as published by the Free Software Foundation; either version 2 of the "
                          "License, or (at your option) any later version.",)),
    ("BSD-2-Clause", (_BSD_START, _BSD_SOURCE, _BSD_BINARY)),
    ("BSD-3-Clause", (_BSD_START, _BSD_SOURCE, _BSD_BINARY, _BSD_NAME)),
    ("CC-BY-NC-4.0", ("Licensed under CC BY-NC 4.0.",)),
    ("CC-BY-NC-4.0", ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",)),
    ("CC-BY-4.0", ("Licensed under CC BY 4.0.",)),
    ("CC-BY-4.0", ("This work is licensed under a Creative Commons Attribution 4.0 International License.",)),
    ("CC-BY-SA-4.0", ("Licensed under CC BY-SA 4.0.",)),
    ("CC-BY-SA-4.0", ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",)),
    ("LGPL-2.1-or-later", ("This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
                           "Lesser General Public License as published by the Free Software Foundation; either version 2.1 of "
                           "the License, or (at your option) any later version.",)),
    ("LGPL-3.0-or-later", (_GNU_3.format("Lesser"),)),
    ("AGPL-3.0-or-later", (_GNU_3.format("Affero"),)),
    ("MPL-2.0", ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",)),
    ("ISC", (_ISC.format("and/or"),)),
    ("ISC", (_ISC.format("and"),)),
    ("Unlicense", ("This is free and unencumbered software released into the public domain.",)),
    ("CC0-1.0", ("To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring "
                 "rights to this software to the public domain worldwide.",)),
)

# An identifier; one with its exception, in any brackets; and terms joined by AND or OR.
_SPDX_NAME = r"[a-z0-9](?:[a-z0-9.+-]*[a-z0-9+])?"
_SPDX_EXCEPTION = rf"\s+with\s+{_SPDX_NAME}"
_SPDX_TERM = rf"(?:\(\s*)*+{_SPDX_NAME}(?:{_SPDX_EXCEPTION})?(?:\s*\))*+"
_SPDX_LINE = rf"(?i)SPDX-License-Identifier:\s*({_SPDX_TERM}(?:\s+(?:and|or)\s+{_SPDX_TERM})*+)"

_SENTENCE_END = r"(?<=[.!?:;])\s+"


def _normal(sentence: str) -> str:
    return re.sub("[^a-z0-9]+", " ", sentence.lower()).strip()


def _rule_table() -> tuple[dict[str, int], list[tuple[str, str]]]:
    """Identifier of each known sentence, and rules as identifier sequences, longest first.

    A notice listed above as one sentence may hold several by the rule that cuts texts.
    """
    cut = [(name, [_normal(part) for sentence in notice for part in re.split(_SENTENCE_END, sentence)])
           for name, notice in RULES]
    known: dict[str, int] = {}
    for _, sentences in cut:
        for sentence in sentences:
            known.setdefault(sentence, len(known) + 1)
    rules = [(name, "," + ",".join(str(known[sentence]) for sentence in sentences) + ",") for name, sentences in cut]
    return known, sorted(rules, key=lambda rule: -rule[1].count(","))


def _known_sentences(text: Column, known: dict[str, int]) -> Column:
    """Identifiers of the known sentences of a text, in order."""
    normal = F.transform(F.split(text, _SENTENCE_END), lambda part: F.trim(
        F.regexp_replace(F.lower(part), "[^a-z0-9]+", " ")))
    table = F.create_map(*(F.lit(value) for item in known.items() for value in item))
    return F.transform(F.filter(normal, lambda part: part.isin(*known)), lambda part: F.element_at(table, part).cast("string"))


def _spdx_names(text: Column) -> Column:
    """Known licences in the SPDX expressions of a text; an exception after WITH is none."""
    known = {name.lower(): name for name in SPDX_NAMES} | {f"{name.lower()}+": f"{name}-or-later" for name in _GNU}
    table = F.create_map(*(F.lit(value) for item in known.items() for value in item))
    names = F.flatten(F.transform(F.regexp_extract_all(text, F.lit(_SPDX_LINE)), lambda line: F.regexp_extract_all(
        F.regexp_replace(F.lower(line), _SPDX_EXCEPTION, ""), F.lit(_SPDX_NAME), F.lit(0))))
    return F.transform(F.filter(names, lambda name: name.isin(*known)), lambda name: F.element_at(table, name))


def document_licenses(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``license``: one row for each licence that a document's text names.

    A sentence may be a line, part of one, or run over several, so texts are read both line
    by line and as running text.  Rules apply in order, and one uses up the sentences that it
    matches, so a notice that begins like a shorter one counts once.  Null and empty texts
    name nothing; repeated rows are reported as often as they occur.
    """
    known, rules = _rule_table()
    text = F.coalesce("text", F.lit(""))
    lines = F.regexp_replace(text, r"\s*\n\s*", ".\n")
    running = F.regexp_replace(F.regexp_replace(text, r"\s*\n\s*\n\s*", ". "), r"\s*\n\s*", " ")
    # Identifier 0 keeps the two readings apart.
    found = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.concat(
        _known_sentences(lines, known), F.array(F.lit("0")), _known_sentences(running, known)).alias("sentences"),
        _spdx_names(text).alias("spdx"))
    start = F.struct(F.concat(F.lit(","), F.array_join("sentences", ","), F.lit(",")).alias("left"),
                     F.col("spdx").alias("names"))
    ordered = F.array(*(F.struct(F.lit(name).alias("name"), F.lit(rule).alias("sequence")) for name, rule in rules))
    names = F.aggregate(ordered, start, lambda state, rule: F.struct(
        F.replace(state["left"], rule["sequence"], F.lit(",")).alias("left"),
        F.when(F.contains(state["left"], rule["sequence"]), F.concat(state["names"], F.array(rule["name"])))
        .otherwise(state["names"]).alias("names")), lambda state: F.array_distinct(state["names"]))
    return found.where((F.size("sentences") > 1) | (F.size("spdx") > 0)).select("doc_id", F.explode(names).alias("license"))


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in the documents table."""
    return document_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
