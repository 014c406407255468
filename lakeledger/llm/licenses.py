"""Licence statements in texts, by known sentences and ordered rules.

A text is normalised, with a mark at every sentence end and line break. Known licence sentences are
looked for between marks, wherever their own lines are broken, and mapped to identifiers. A rule is a sequence of identifiers; a licence is found where a text's
known sentences contain that sequence in order, whatever stands between them.
Sentences that meet a longer rule don't count for a shorter one that it contains. Everything happens within the row, so nothing is shuffled.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sentences of licence notices as they stand in files, by identifier. Behind "..." a sentence may have begun before.
SENTENCES = {
    "apache-short": "Licensed under the Apache License, Version 2.0.",
    "apache-file": 'Licensed under the Apache License, Version 2.0 (the "License");',
    "apache-comply": "you may not use this file except in compliance with the License.",
    "apache-copy": "You may obtain a copy of the License at",
    "apache-basis": 'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    "mit-short": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "mit-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:',
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-endorse": "... may be used to endorse or promote products derived from this software without specific prior written permission.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "isc-grant-and": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "mpl-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "unlicense-grant": "This is free and unencumbered software released into the public domain.",
    "cc0-grant": "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide.",
    "boost-title": "Boost Software License - Version 1.0 - August 17th, 2003",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:",
    "epl1-notice": "... are made available under the terms of the Eclipse Public License v1.0",
    "epl1-where": "... are made available under the terms of the Eclipse Public License v1.0 which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html",
    "epl2-notice": "... are made available under the terms of the Eclipse Public License 2.0",
    "epl2-where": "... are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/",
    "apache-title": "Apache License Version 2.0, January 2004",
    "gpl2-title": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "gpl3-title": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "lgpl21-title": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    "lgpl3-title": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "agpl3-title": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    "gpl3-short": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-free": "This program is free software:",
    "gpl3-terms": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "cc-by-nc-short": "Licensed under CC BY-NC 4.0.",
    "cc-by-short": "Licensed under CC BY 4.0.",
    "cc-by-work": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "cc-by-sa-work": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "cc-by-nc-work": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
}

# Licence and the known sentences that state it, in order.
RULES = (
    ("Apache-2.0", ("apache-short",)),
    ("Apache-2.0", ("apache-file", "apache-comply")),
    ("Apache-2.0", ("apache-copy", "apache-basis")),
    ("MIT", ("mit-short",)),
    ("MIT", ("mit-licensed",)),
    ("MIT", ("mit-grant", "mit-notice")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("ISC", ("isc-grant",)),
    ("ISC", ("isc-grant-and",)),
    ("MPL-2.0", ("mpl-notice",)),
    ("Unlicense", ("unlicense-grant",)),
    ("CC0-1.0", ("cc0-grant",)),
    ("BSL-1.0", ("boost-title",)),
    ("Zlib", ("zlib-grant",)),
    ("EPL-1.0", ("epl1-notice",)),
    ("EPL-1.0", ("epl1-where",)),
    ("EPL-2.0", ("epl2-notice",)),
    ("EPL-2.0", ("epl2-where",)),
    ("Apache-2.0", ("apache-title",)),
    ("GPL-2.0-only", ("gpl2-title",)),
    ("GPL-3.0-only", ("gpl3-title",)),
    ("LGPL-2.1-only", ("lgpl21-title",)),
    ("LGPL-3.0-only", ("lgpl3-title",)),
    ("AGPL-3.0-only", ("agpl3-title",)),
    ("GPL-3.0-only", ("gpl3-short",)),
    ("GPL-3.0-or-later", ("gpl-free", "gpl3-terms")),
    ("CC-BY-NC-4.0", ("cc-by-nc-short",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-work",)),
    ("CC-BY-4.0", ("cc-by-short",)),
    ("CC-BY-4.0", ("cc-by-work",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-work",)),
)

# Names that state a licence behind an opening such as "This project is licensed under the".
NAMES = {
    "Apache-2.0": ["Apache License 2.0", "Apache License, Version 2.0", "Apache 2.0 License", "Apache-2.0 License"],
    "MIT": ["MIT License", "MIT"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License"],
    "ISC": ["ISC License"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, version 2.0", "MPL 2.0"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"],
    "Unlicense": ["Unlicense"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0"],
    "EPL-1.0": ["Eclipse Public License 1.0", "Eclipse Public License v1.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v2.0"],
    "Zlib": ["zlib License"],
}
OPENING = (r"(?:this [a-z]+ is )?(?:dual )?(?:licensed|released|distributed|available) under (?:either )?(?:of )?(?:the )?(?:terms of )?(?:the )?"
           r"|spdx license identifier |licen[sc]e ")
# What may follow a name: an exception to its licence, or another name.
EXCEPTION = r"(?: with (?:[a-z0-9]+ ){1,6}exception(?: [0-9]+)*)?"
ANOTHER = r" (?:[|] )*(?:or|and) (?:[|] )*(?:the )?"

for _short, _kind, _version in (("GPL", "General", "2.0"), ("GPL", "General", "3.0"), ("LGPL", "Lesser General", "2.1"),
                                ("LGPL", "Lesser General", "3.0"), ("AGPL", "Affero General", "3.0")):
    _id, _full, _number = f"{_short}-{_version}", f"GNU {_kind} Public License", _version.removesuffix(".0")
    _terms = f"you can redistribute it and/or modify it under the terms of the {_full}"
    NAMES[f"{_id}-only"] = [_id, *(f"{x}{v}{_number}" for x in (_full, _short, f"GNU {_short}") for v in (" version ", " v", "v"))]
    NAMES[f"{_id}-or-later"] = [f"{_full}, version {_number} or later", f"{_full}, version {_number} or any later version"]
    SENTENCES[f"{_id}-terms"] = f"{_terms} version {_number} as published by the Free Software Foundation."
    RULES += ((f"{_id}-only", (f"{_id}-terms",)),)
    if _id != "GPL-3.0":
        SENTENCES[f"{_id}-later"] = f"{_terms} as published by the Free Software Foundation; either version {_number} of the License, or (at your option) any later version."
        RULES += ((f"{_id}-or-later", (f"{_id}-later",)),)
RULES += tuple((name, (f"named-{name}",)) for name in NAMES)

# A sentence may begin and end at a full stop or the like, at a dash, or with a line.
SENTENCE_END = r"(?<=[.!?:;])\s+|\s[-\u2013\u2014]+\s|[\r\n]+"
# Every known sentence has one of these words.
CUES = r"(?i)licen[sc]e|copyright|permission|redistribut|free software|public domain"


def plain(sentence: str) -> str:
    """Lower-cased words and numbers with single spaces between them."""
    return re.sub(r"[^a-z0-9]+", " ", sentence.lower()).strip()


def known_sentences(text: F.Column, sentences: dict[str, str] = SENTENCES) -> F.Column:
    """Identifiers of the known sentences in a text, in order."""
    names = {plain(x): f"named-{name}" for name, called in NAMES.items() for x in (name, *called)}
    ids = F.create_map(*(F.lit(x) for pair in ({plain(x): i for i, x in sentences.items()} | names).items() for x in pair))
    anywhere = [plain(x) for x in sentences.values() if x.startswith("...")] or ["(?!)"]
    whole = sorted((plain(x) for x in sentences.values() if not x.startswith("...")), key=len, reverse=True)
    name = f"(?:{'|'.join(sorted(names, key=len, reverse=True))})"
    named = f"(?:{OPENING}){name}{EXCEPTION}(?:{ANOTHER}{name}{EXCEPTION})*(?: at your option)?"
    pattern = f"(?:(?<=[|] )(?:{'|'.join(whole)}|{named})|(?<= )(?:{'|'.join(anywhere)}))(?= [|])"
    pattern = re.sub(r"(?<=[a-z0-9]) ", " (?:[|] )*", pattern)  # marks may stand between any two words
    marked = F.concat(F.lit("|"), F.regexp_replace(F.replace(text, F.lit("|"), F.lit(" ")), SENTENCE_END, "|"), F.lit("|"))
    marked = F.regexp_replace(F.regexp_replace(F.lower(marked), "[^a-z0-9|]+", " "), " ?[|][ |]*", " | ")
    found = F.transform(F.regexp_extract_all(marked, F.lit(pattern), F.lit(0)), lambda s: F.replace(s, F.lit("| "), F.lit("")))
    listed = lambda s: F.transform(F.regexp_extract_all(s, F.lit(f"(?<= ){name}(?= |$)"), F.lit(0)), lambda n: F.try_element_at(ids, n))
    known = F.transform(found, lambda s: F.when(F.try_element_at(ids, s).isNotNull(), F.array(F.try_element_at(ids, s))).otherwise(listed(s)))
    return F.when(text.rlike(CUES), F.array_compact(F.flatten(known)))


def contains(longer: tuple[str, ...], shorter: tuple[str, ...]) -> bool:
    """Whether a rule has all sentences of another in order, and more."""
    rest = iter(longer)
    return len(longer) > len(shorter) and all(i in rest for i in shorter)


def notice(ids: tuple[str, ...]) -> str:
    """Pattern of a rule's sentences in a line of identifiers, without a second beginning among them."""
    first, *others = (re.escape(f"|{i}|") for i in ids)
    return first + "".join(f"(?:(?!{first}).)*?{i}" for i in others)


def licensed(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", sentences: dict[str, str] = SENTENCES,
             rules: tuple[tuple[str, tuple[str, ...]], ...] = RULES) -> DataFrame:
    """Rows whose text states a licence: ``doc_id``, ``licenses`` (sorted) and the known ``sentences`` found.

    NULL and empty texts state none. Repeated rows are judged one by one. Where a text offers a choice ("MIT OR Apache-2.0"), all of it is
    listed. Exceptions ("WITH ...") aren't.
    """
    # Exploding a single value keeps Spark from repeating its expression wherever it is used.
    known = F.explode(F.array(known_sentences(F.col(text), sentences)))
    found = docs.select(F.col(doc_id).alias("doc_id"), known.alias("sentences"))
    found = found.filter(F.size("sentences") > 0)
    # Sentence names have no "|", so a pattern with gaps finds the sequences.
    line = F.concat(F.lit("|"), F.array_join("sentences", "||"), F.lit("|"))
    names = []
    for name, ids in rules:
        rest = line
        for other, longer in rules:
            if other != name and contains(longer, ids):
                rest = F.regexp_replace(rest, notice(longer), "")
        names.append(F.when(rest.like("".join(f"%|{i}|" for i in ids) + "%"), F.lit(name)))
    licenses = F.array_sort(F.array_distinct(F.array_compact(F.array(*names))))
    return found.select("doc_id", licenses.alias("licenses"), "sentences").filter(F.size("licenses") > 0)
