"""Recognising licences by their sentences.

A text is cut into sentences, which are compared without case and punctuation.
A sentence that isn't known is cut further, at colons, semicolons and lines that
start with a capital.  Where a licence's wording holds a name of the licensor's
own, the comparison starts after it.
Known licence sentences give an identifier each; a document's identifiers, in
their order, are then matched against ordered rules.  A rule holds where its
sentences follow each other with no other known sentence between them.

A null or empty text has no licence.  Repeated rows are judged alike.  An empty
table gives an empty result.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from satscope.llm.text import let

#: SPDX name without its ending, name in the notice, version.
GNU = (
    ("GPL-2.0", "general", "2"),
    ("GPL-3.0", "general", "3"),
    ("LGPL-2.0", "library general", "2"),
    ("LGPL-2.1", "lesser general", "2 1"),
    ("LGPL-3.0", "lesser general", "3"),
    ("AGPL-3.0", "affero general", "3"),
)
#: SPDX name, name in the notice, kind of licence.
CREATIVE_COMMONS = (
    ("CC-BY-4.0", "attribution", "permissive"),
    ("CC-BY-SA-4.0", "attribution sharealike", "copyleft"),
    ("CC-BY-NC-4.0", "attribution noncommercial", "restricted"),
    ("CC-BY-ND-4.0", "attribution noderivatives", "restricted"),
    ("CC-BY-NC-SA-4.0", "attribution noncommercial sharealike", "restricted"),
    ("CC-BY-NC-ND-4.0", "attribution noncommercial noderivatives", "restricted"),
)


def _short(name: str) -> str:
    """The sentence identifier of a licence: gpl-3 for GPL-3.0."""
    return name.lower().removesuffix(".0")


def _gnu_sentences() -> dict[str, str]:
    found = {}
    for name, title, version in GNU:
        terms = f"you can redistribute it and or modify it under the terms of the gnu {title} public license"
        by = "as published by the free software foundation"
        found[f"{terms} {by} either version {version} of the license or at your option any later version"] = f"{_short(name)}-later"
        for only in (f"{by} version {version}", f"{by} version {version} of the license", f"version {version} {by}"):
            found[f"{terms} {only}"] = _short(name)
    return found


def _creative_commons_sentences() -> dict[str, str]:
    found = {}
    for name, title, _ in CREATIVE_COMMONS:
        short = name.lower().replace("-", " ").replace(".", " ")
        for start in ("licensed under", "this work is licensed under"):
            found[f"{start} {short}"] = _short(name)
            for article in ("a", "the"):
                found[f"{start} {article} creative commons {title} 4 0 international license"] = _short(name)
    return found


#: Normalised sentences of public licences and licence notices, with an identifier for each.
SENTENCES = {
    "released under the mit license": "mit",
    "licensed under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions": "mit-grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit-notice",
    "licensed under the apache license version 2 0": "apache-2",
    "licensed under the apache license version 2 0 the license": "apache-2-header",
    "you may not use this file except in compliance with the license": "apache-2-compliance",
    "this work is licensed under the gnu general public license version 2": "gpl-2",
    "this work is licensed under the gnu general public license version 3": "gpl-3",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd-grant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer": "bsd-source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution": "bsd-binary",
    "nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission": "bsd-names",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies": "isc",
    "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies": "isc",
    "this source code form is subject to the terms of the mozilla public license v": "mpl-terms",
    "if a copy of the mpl was not distributed with this file you can obtain one at http mozilla org mpl 2 0": "mpl-2-copy",
    "if a copy of the mpl was not distributed with this file you can obtain one at https mozilla org mpl 2 0": "mpl-2-copy",
    **_gnu_sentences(),
    **_creative_commons_sentences(),
}
#: SPDX name, kind of licence, sentence identifiers in order.
RULES = (
    ("MIT", "permissive", ("mit",)),
    ("MIT", "permissive", ("mit-grant", "mit-notice")),
    ("Apache-2.0", "permissive", ("apache-2",)),
    ("Apache-2.0", "permissive", ("apache-2-header", "apache-2-compliance")),
    ("BSD-2-Clause", "permissive", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("BSD-3-Clause", "permissive", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("ISC", "permissive", ("isc",)),
    ("MPL-2.0", "copyleft", ("mpl-terms", "mpl-2-copy")),
    *((f"{name}-only", "copyleft", (_short(name),)) for name, _, _ in GNU),
    *((f"{name}-or-later", "copyleft", (f"{_short(name)}-later",)) for name, _, _ in GNU),
    *((name, kind, (_short(name),)) for name, _, kind in CREATIVE_COMMONS),
)
#: Every known sentence has one of these words, so texts without them need no cutting.
HINT = r"(?i)licensed|license|permission|redistribut|permitted|\bmpl\b"
#: Ends of sentences, with lines of signs only; where sentences that aren't known are cut further.
ENDS = r"(?<=[.!?])\s+|\n[^\p{L}\p{N}\n]*\n"
INNER_ENDS = r"(?<=[;:])\s+|\n(?=\p{Lu})|(?<=\()(?=\p{Lu})"
#: Starts that hold a name of the licensor's own: the program in GNU notices, the holder in BSD licences.
NAMED = r"^(?:.* is free software (?=you can )|neither the name of .* (?=nor the names ))"


def sentence_ids(text: Column) -> Column:
    """The identifiers of a text's known licence sentences, in their order."""
    plain = lambda s: F.btrim(F.regexp_replace(F.lower(s), r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    table = F.create_map(*[F.lit(x) for x in chain.from_iterable(SENTENCES.items())])
    find = lambda s: F.try_element_at(table, F.regexp_replace(plain(s), NAMED, ""))
    pieces = lambda s: F.filter(F.transform(F.filter(F.split(s, INNER_ENDS), lambda x: x.rlike(HINT)), find), lambda x: x.isNotNull())
    known = F.transform(
        F.filter(F.split(text, ENDS), lambda s: s.rlike(HINT)),
        lambda s: let(find(s), lambda whole: F.when(whole.isNotNull(), F.array(whole)).otherwise(pieces(s))),
    )
    return F.when(text.rlike(HINT), F.flatten(known)).otherwise(F.array().cast("array<string>"))


def _licences(ids: Column) -> Column:
    """SPDX names of the rules that hold; a rule that is part of a longer one that holds is left out."""
    line = F.concat(F.lit(","), F.array_join(ids, ","), F.lit(","))
    holds = lambda rule: line.contains(f",{','.join(rule)},")
    found = []
    for name, _, rule in RULES:
        case = holds(rule)
        for _, _, longer in RULES:
            if len(longer) > len(rule) and longer[: len(rule)] == rule:
                case &= ~holds(longer)
        found.append(F.when(case, F.lit(name)))
    return F.array_distinct(F.array_compact(F.array(*found)))


def scan_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, sentence_ids, licenses, restricted) of every row."""
    found = let(sentence_ids(F.coalesce(F.col(text), F.lit(""))), lambda ids: F.struct(ids.alias("sentence_ids"), _licences(ids).alias("licenses")))
    strict = F.lit(sorted({name for name, kind, _ in RULES if kind != "permissive"}))
    return docs.select(F.col(doc_id).alias("doc_id"), found.alias("found")).select(
        "doc_id", "found.*", F.arrays_overlap("found.licenses", strict).alias("restricted")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document names or contains."""
    return scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
