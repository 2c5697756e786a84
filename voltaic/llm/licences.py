"""Licences named or quoted in texts, recognised sentence by sentence.

Texts are cut into sentences, which are normalised (lower case, single blanks, no
punctuation, no opening such as "this software is"). Known licence sentences have an
identifier; the identifiers of a text, in order, are matched against the licence rules. A
rule is a sequence of identifiers. Rules are tried from the first to the last, and what
one has matched isn't available to the next, so that a licence is not also reported as the
shorter one that it contains.

Sentences are looked for in single lines and in paragraphs (for wrapped texts). Null and
empty texts have none.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Known licence sentences, normalised, by identifier.
SENTENCES = {
    "apache-notice": ["licensed under the apache license version 2 0", "licensed under the apache license version 2 0 the license",
                      "licensed under the apache license 2 0", "licensed under the apache license v2 0", "licensed under the apache 2 0 license",
                      "licensed under apache license 2 0", "licensed under apache 2 0",
                      "the asf licenses this file to you under the apache license version 2 0 the license"],
    "apache-title": ["apache license version 2 0 january 2004"],
    "mit-notice": ["licensed under the mit license", "licensed under mit license", "licensed under mit", "mit license", "the mit license", "the mit license mit"],
    "mit-grant": [
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation "
        "files the software to deal in the software without restriction including without limitation the rights to use copy modify "
        "merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is "
        "furnished to do so subject to the following conditions"],
    "mit-condition": [
        "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"],
    "isc-grant": [
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided "
        "that the above copyright notice and this permission notice appear in all copies"],
    "bsd-grant": [
        "redistribution and use in source and binary forms with or without modification are permitted provided that the following "
        "conditions are met"],
    "bsd-source": [
        "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"],
    "bsd-binary": [
        "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer "
        "in the documentation and or other materials provided with the distribution"],
    "bsd-names": [
        "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived "
        "from this software without specific prior written permission"],
    "gpl2-notice": ["licensed under the gnu general public license version 2", "licensed under the gnu general public license v2 0",
                    "licensed under the gnu gpl version 2", "licensed under the gpl version 2", "licensed under the gplv2"],
    "gpl3-notice": ["licensed under the gnu general public license version 3", "licensed under the gnu general public license v3 0",
                    "licensed under the gnu gpl version 3", "licensed under the gpl version 3", "licensed under the gplv3"],
    "gpl2-title": ["gnu general public license version 2 june 1991"],
    "gpl3-title": ["gnu general public license version 3 29 june 2007"],
    "mpl2-title": ["mozilla public license version 2 0"],
    "gpl2-later": [
        "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software "
        "foundation either version 2 of the license or at your option any later version"],
    "gpl3-later": [
        "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software "
        "foundation either version 3 of the license or at your option any later version"],
    # The same notices with a semicolon after "Foundation", which ends a sentence.
    "gpl-terms": [
        "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software "
        "foundation"],
    "gpl2-or-later": ["either version 2 of the license or at your option any later version"],
    "gpl3-or-later": ["either version 3 of the license or at your option any later version"],
    "lgpl-terms": [
        "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free "
        "software foundation"],
    "lgpl21-or-later": ["either version 2 1 of the license or at your option any later version"],
    "lgpl3-later": [
        "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free "
        "software foundation either version 3 of the license or at your option any later version"],
    "agpl3-later": [
        "you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free "
        "software foundation either version 3 of the license or at your option any later version"],
    "cc0": ["dedicated to the public domain under cc0 1 0 universal", "licensed under cc0 1 0 universal", "licensed under cc0 1 0",
            "licensed under the cc0 1 0 universal license", "cc0 1 0 universal", "creative commons cc0 1 0 universal"],
    "mpl2-notice": [
        "subject to the terms of the mozilla public license v 2 0", "licensed under the mozilla public license version 2 0"],
    "cc-by-4": ["licensed under cc by 4 0", "licensed under a creative commons attribution 4 0 international license",
                "licensed under the creative commons attribution 4 0 international license",
                "creative commons attribution 4 0 international public license"],
    "cc-by-sa-4": ["licensed under cc by sa 4 0", "licensed under a creative commons attribution sharealike 4 0 international license",
                   "licensed under the creative commons attribution sharealike 4 0 international license",
                   "creative commons attribution sharealike 4 0 international public license"],
    "cc-by-nc-4": ["licensed under cc by nc 4 0",
                   "licensed under a creative commons attribution noncommercial 4 0 international license",
                   "licensed under the creative commons attribution noncommercial 4 0 international license",
                   "creative commons attribution noncommercial 4 0 international public license"],
}

# Sentences that state two licences to choose from, with the identifiers that they stand for.
CHOICES = {f"licensed under {either}apache license {version}2 0 or {the}mit license{end}": ("apache-notice", "mit-notice")
           for either in ("", "either of ", "either the ", "the ") for version in ("", "version ") for the in ("", "the ")
           for end in ("", " at your option")}

# Licences (SPDX names) and the sentences that state them. Longer rules come before the rules they contain.
RULES = [
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("MIT", ["mit-notice", "mit-grant", "mit-condition"]),
    ("MIT", ["mit-grant", "mit-condition"]),
    ("MIT", ["mit-notice"]),
    ("ISC", ["isc-grant"]),
    ("Apache-2.0", ["apache-title"]),
    ("Apache-2.0", ["apache-notice"]),
    # The full texts end with an example notice, which grants no later versions.
    ("GPL-2.0-only", ["gpl2-title", "gpl-terms", "gpl2-or-later"]),
    ("GPL-2.0-only", ["gpl2-title"]),
    ("GPL-3.0-only", ["gpl3-title", "gpl3-later"]),
    ("GPL-3.0-only", ["gpl3-title"]),
    ("GPL-2.0-or-later", ["gpl-terms", "gpl2-or-later"]),
    ("GPL-2.0-or-later", ["gpl2-later"]),
    ("GPL-3.0-or-later", ["gpl-terms", "gpl3-or-later"]),
    ("GPL-3.0-or-later", ["gpl3-later"]),
    ("LGPL-2.1-or-later", ["lgpl-terms", "lgpl21-or-later"]),
    ("LGPL-3.0-or-later", ["lgpl-terms", "gpl3-or-later"]),
    ("LGPL-3.0-or-later", ["lgpl3-later"]),
    ("AGPL-3.0-or-later", ["agpl3-later"]),
    ("GPL-2.0-only", ["gpl2-notice"]),
    ("GPL-3.0-only", ["gpl3-notice"]),
    ("MPL-2.0", ["mpl2-notice"]),
    ("MPL-2.0", ["mpl2-title"]),
    ("CC-BY-4.0", ["cc-by-4"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4"]),
    ("CC0-1.0", ["cc0"]),
]
# Tags like "SPDX-License-Identifier: MIT" state each of these licences too.
TAGS = {name: f"tag-{name}" for name in dict(RULES)}

# The points in "v. 2.0" and "Some Company Inc. nor" end no sentence, nor does the colon of a tag.
_SENTENCE_ENDS = r"(?<=[.!?:;])(?<!\b(?:[Vv]|Inc|Ltd|Corp|Co)\.)(?<!Identifier:)\s+"
_LINE_ENDS = rf"\n(?!\s*Version [0-9])|{_SENTENCE_ENDS}"  # titles have their version on the next line
_PARAGRAPH_ENDS = rf"\n[\s*#/;%=-]*\n|{_SENTENCE_ENDS}"  # also at the empty lines of comments
_OPENING = (r"^(?:(?!(?:not|never|none|if|whether|that|which|what|who) )[a-z0-9]+ ){1,20}(?:is|are) (?=licensed|subject|dedicated)"
            r"|^[0-9] (?=licensed|subject)")
# Every rule has a sentence with one of these.
_HINT = r"(?i)licen[sc]e|permission|redistribution|public domain|cc0|(?:released|distributed|available|provided)[\s*#/]+under"


def normalised(sentence: Column) -> Column:
    """Letters and digits in lower case with single blanks between the words."""
    plain = F.trim(F.regexp_replace(F.lower(sentence), "[^a-z0-9]+", " "))
    verb = F.regexp_replace(plain, r"\b(?:released|distributed|made available|available|provided) under\b", "licensed under")
    holder = F.regexp_replace(verb, "^(?:[0-9] )?neither the names? of .{1,200}? nor the names of its contributors",
                              "neither the name of the copyright holder nor the names of its contributors")
    return F.regexp_replace(holder, _OPENING, "")


def known_sentences() -> dict[str, tuple[str, ...]]:
    """Each known sentence with the identifiers that it stands for."""
    single = {spelling: (name,) for name, spellings in SENTENCES.items() for spelling in spellings}
    tags = {"spdx license identifier " + re.sub("[^a-z0-9]+", " ", name.lower()): (tag,) for name, tag in TAGS.items()}
    return single | CHOICES | tags


def sentence_ids(text: Column, ends: str) -> Column:
    """Identifiers of the licence sentences of a text, in order."""
    known = F.create_map(*[x for sentence, ids in known_sentences().items() for x in (F.lit(sentence), F.array(*map(F.lit, ids)))])
    found = F.transform(F.split(text, ends, -1), lambda s: F.element_at(known, normalised(s)))
    return F.flatten(F.filter(found, lambda ids: ids.isNotNull()))


def match_rules(ids: Column) -> Column:
    """Licences whose sentence sequences occur in the identifiers, in the order of the rules."""
    left = F.concat(F.lit("|"), F.array_join(ids, "||"), F.lit("|"))
    found = []
    for name, sequence in [*RULES, *((name, [tag]) for name, tag in TAGS.items())]:
        wanted = "||".join(sequence)
        found.append(F.when(F.contains(left, F.lit(f"|{wanted}|")), F.lit(name)))
        left = F.replace(left, F.lit(f"|{wanted}|"), F.lit("/"))
    return F.array_compact(F.array(*found))


def find_licences(docs: DataFrame) -> DataFrame:
    """Add ``licence_sentences`` (identifiers) and ``licences`` (sorted SPDX names) to every row."""
    text = F.coalesce("text", F.lit(""))
    none = F.array().cast("array<string>")
    rows = docs.drop("licence_sentences", "licences", "_lines", "_paragraphs").withColumns({
        "_lines": F.when(text.rlike(_HINT), sentence_ids(text, _LINE_ENDS)).otherwise(none),
        "_paragraphs": F.when(text.rlike(_HINT), sentence_ids(text, _PARAGRAPH_ENDS)).otherwise(none)})
    more = F.size("_paragraphs") > F.size("_lines")
    return rows.withColumns({
        "licence_sentences": F.when(more, F.col("_paragraphs")).otherwise(F.col("_lines")),
        "licences": F.array_sort(F.array_union(match_rules(F.col("_lines")), match_rules(F.col("_paragraphs")))),
    }).drop("_lines", "_paragraphs")


def scan_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the licences it states and the licence sentences found."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return find_licences(docs).select("doc_id", "licences", "licence_sentences")
