"""Recognise licence notices by their sentences.

Known sentences get identifiers; the sequence of a text's identifiers is then read with
ordered rules, the fullest notice first, so a licence is named only when the sentences
that make it up follow each other.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from postlens.llm.tasks import map_values

# Words between the parts of one notice; they name no other licence.
_GAP = r"(?: (?!gnu\b|apache\b|mozilla\b|creative\b|mit\b|bsd\b|a?gpl|lgpl)\S+)"
_VERSION = rf"{_GAP}{{0,12}}? (?:version |v[ .]?)(\d+(?:\.\d+)*)"
_LATER = rf"{_VERSION}(?:\+|{_GAP}{{0,12}}? or(?: later|{_GAP}{{0,8}}? any later version)\b)"
_LESSER = r"gnu (?:lesser|library|library or lesser) general public license"
# Sentences of public licences and of the usual references to them, after normalising:
# lower case, words and version numbers only.  A group in a pattern is the version.
SENTENCES = {
    # Full texts mention other licences, which do not apply to them.
    "": r"^.*(?:secondary license means|the ordinary gnu general public license version).*",
    "apache": r"(?:licensed|this file to you|released|distributed) under the (?:terms of the )?apache (?:software )?(?:license )?(?:version |v[ .]?)?(\d(?:\.\d)?)\b",
    "apache-title": r"apache license version (\d\.\d) january 2004",
    "apache-terms": r"license shall mean the terms and conditions for use reproduction and distribution as defined by sections 1 through 9",
    "gpl-later": rf"gnu general public license{_LATER}",
    "gpl": rf"gnu general public license{_VERSION}\b",
    "gpl-2-terms": r"this license applies to any program or other work which contains a notice placed by the copyright holder",
    "gpl-terms": r"this license refers to version (\d) of the gnu general public license",
    "lgpl-later": rf"{_LESSER}{_LATER}",
    "lgpl": rf"{_LESSER}{_VERSION}\b",
    "lgpl-2-terms": r"this license agreement applies to any software library which contains a notice placed by the copyright holder",
    "lgpl-2.1-terms": r"this license agreement applies to any software library or other program which contains a notice placed by the copyright holder",
    "lgpl-terms": r"this license refers to version (\d) of the gnu lesser general public license",
    "agpl-later": rf"gnu affero general public license{_LATER}",
    "agpl": rf"gnu affero general public license{_VERSION}\b",
    "agpl-terms": r"this license refers to version (\d) of the gnu affero general public license",
    "gnu-example": r"how to apply these terms to your new (?:programs|libraries)",
    "mpl": r"(?:subject to|under) the (?:terms of the )?mozilla public license (?:version |v[ .]?)(\d(?:\.\d)?)\b",
    "mpl-title": r"^mozilla public license version (\d\.\d)\b",
    "mpl-terms": r"(?:modifications which|modifications that) you create or to which you contribute (?:are governed by|must be under) the terms of this license",
    "epl": r"(?:^|(?:under|subject to) the (?:terms of the )?)eclipse public license (?:version |v[ .]?)?(\d(?:\.\d)?)\b",
    "boost": r"boost software license (?:version |v[ .]?)?(\d(?:\.\d)?)\b",
    "boost-grant": r"permission is hereby granted free of charge to any person or organization obtaining a copy",
    "ofl": r"sil open font license (?:version |v[ .]?)?(\d(?:\.\d)?)\b",
    "ofl-grant": r"permission is hereby granted free of charge to any person obtaining a copy of the font software",
    "zlib-grant": r"permission is granted to anyone to use this software for any purpose",
    "zlib-origin": r"the origin of this software must not be misrepresented",
    "unlicense": r"this is free and unencumbered software released into the public domain",
    "cc0": r"(?:licensed|released|distributed) under (?:the )?(?:creative commons )?(?:cc0|cc zero|zero)\b",
    "cc0-title": r"cc0 (?:public domain dedication|1\.0 universal)",
    "cc0-waiver": r"to the extent possible under law(?: \S+){1,40}? ha(?:s|ve) (?:waived|dedicated) all copyright",
    "cc": r"licensed under (?:a |the )?(?:cc|creative commons) ((?:by|attribution)(?: (?:nc|nd|sa|noncommercial|noderivatives|noderivs|sharealike))* \d(?:\.\d)?)\b",
    "mit": r"under the (?:terms of the )?(?:mit|expat) license",
    "mit-grant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": r"the above copyright notice and this permission notice shall be included in all copies",
    "isc-grant": r"permission to use copy modify and or distribute this software for any purpose",
    "bsd": r"under (?:the |a )?(?:terms of the )?(?:bsd )?(\d) clause (?:bsd )?license",
    "bsd-grant": r"redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": r"redistributions of source code must retain the above copyright notice",
    "bsd-binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd-names": r"neither the names? of(?: \S+){1,60}? may be used to endorse or promote products",
    "no-warranty": r"(?:this|the) software is provided (?:by (?:\S+ ){1,60}?)?as is\b",
}
# Licence names by sequence of sentences; {} takes the version of the first one.  A
# sequence without a name is part of a licence's text and names none.
RULES = [
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names", "no-warranty"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "no-warranty"]),
    ("MIT", ["mit-grant", "mit-notice", "no-warranty"]),
    ("ISC", ["isc-grant", "no-warranty"]),
    ("Zlib", ["no-warranty", "zlib-grant", "zlib-origin"]),
    ("Zlib", ["zlib-grant", "zlib-origin"]),
    ("BSL-1.0", ["boost-grant", "no-warranty"]),
    ("BSL-{}", ["boost"]),
    ("Unlicense", ["unlicense", "no-warranty"]),
    ("Unlicense", ["unlicense"]),
    ("OFL-{}", ["ofl"]),
    ("", ["ofl-grant"]),
    ("EPL-{}", ["epl"]),
    ("CC0-1.0", ["cc0"]),
    ("CC0-1.0", ["cc0-title"]),
    ("CC0-1.0", ["cc0-waiver"]),
    ("BSD-{}-Clause", ["bsd"]),
    ("MIT", ["mit"]),
    ("Apache-{}", ["apache"]),
    ("Apache-{}", ["apache-title"]),
    ("Apache-2.0", ["apache-terms"]),
    ("", ["gnu-example", "gpl-later"]),
    ("", ["gnu-example", "lgpl-later"]),
    ("", ["gnu-example", "agpl-later"]),
    ("", ["gnu-example"]),
    ("GPL-{}-or-later", ["gpl-later"]),
    ("GPL-{}", ["gpl"]),
    ("GPL-2", ["gpl-2-terms"]),
    ("GPL-{}", ["gpl-terms"]),
    ("LGPL-{}-or-later", ["lgpl-later"]),
    ("LGPL-{}", ["lgpl"]),
    ("LGPL-2", ["lgpl-2-terms"]),
    ("LGPL-2.1", ["lgpl-2.1-terms"]),
    ("LGPL-{}", ["lgpl-terms"]),
    ("AGPL-{}-or-later", ["agpl-later"]),
    ("AGPL-{}", ["agpl"]),
    ("AGPL-{}", ["agpl-terms"]),
    ("MPL-{}", ["mpl"]),
    ("MPL-{}", ["mpl-title", "mpl-terms"]),
    ("", ["mpl-title"]),
    ("CC-{}", ["cc"]),
    ("{}", ["spdx"]),
]
_HINT = re.compile(
    r"licen[sc]e|permission|redistribution|neither\s+the\s+name|as[\s-]+is|how\s+to\s+apply|"
    r"public\s+domain|misrepresented|under\s+(?:the\s+)?(?:a|l)?gpl|cc0|under\s+law", re.IGNORECASE
)
# A version may follow "v." or stand in a paragraph of its own.
_END = re.compile(r"(?<!\b[vV])[.:!?][\"')]*\s+|\n\s*\n(?!\s*[Vv]ersion\b)")
_ID = r"\(*[A-Za-z0-9][A-Za-z0-9.+:-]*\)*"
# An SPDX tag holds an expression of licence names, which keep their case.
_SPDX = re.compile(rf"SPDX-License-Identifier:[ \t]*({_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_ID})*)", re.IGNORECASE)
_SHORT = {"attribution": "by", "noncommercial": "nc", "noderivatives": "nd", "noderivs": "nd", "sharealike": "sa"}
# The usual abbreviations of the GNU licences, where something is under them.
_GNU = re.compile(r"\bunder (?:the )?(?:terms of the )?(?:gnu )?(a|l|)gpl ?(?:version |v ?)?(?=\d)")
_GNU_KINDS = {"": "", "a": "affero ", "l": "lesser "}
# What stands before a licence that does not apply.
_NOT = re.compile(
    r"\b(?:not|never|no longer|cannot|[a-z]+n t)(?: (?:be|been|being|yet|currently))?"
    r"(?: (?:licensed|released|distributed|available|covered|provided|published))?"
    r"(?: (?:under|by|subject to))?(?: the terms of)?(?: (?:the|a|an))? ?$"
)
_KNOWN = [(name, re.compile(rf"(?<!\S){pattern}")) for name, pattern in SENTENCES.items()]


def _known_sentences(text: str) -> list[tuple[str, str]]:
    found = []
    for sentence in _END.split(text):
        if not _HINT.search(sentence):
            continue
        plain = " ".join(re.findall(r"[a-z0-9]+(?:\.[0-9]+)*\+?", sentence.lower()))
        plain = _GNU.sub(lambda m: f"under the gnu {_GNU_KINDS[m[1]]}general public license version ", plain)
        done = 0
        for start, _, name, m in sorted((m.start(), i, name, m) for i, (name, p) in enumerate(_KNOWN) for m in p.finditer(plain)):
            if start >= done:
                done = m.end()
                version = " ".join(_SHORT.get(w, w) for w in m[1].split()) if m.re.groups else ""
                applies = name and not _NOT.search(plain[max(0, start - 80) : start])
                found += [(name, version.upper().replace(" ", "-"))] if applies else []
    return found


def sentence_ids(text: str) -> list[tuple[str, str]]:
    """Identifier and version of each known sentence, in order."""
    if not _HINT.search(text):
        return []
    found, at = [], 0
    for tag in _SPDX.finditer(text):
        found += [*_known_sentences(text[at : tag.start()]), ("spdx", re.sub("[()]", "", tag[1]).rstrip(".:"))]
        at = tag.end()
    return found + _known_sentences(text[at:])


def license_names(sentences: list[tuple[str, str]]) -> list[str]:
    """Read a sequence of sentences with the rules; one that fits none is ``unknown``."""
    names, at = [], 0
    while at < len(sentences):
        ids = [name for name, _ in sentences[at:at + 5]]
        name, used = next(((n, len(rule)) for n, rule in RULES if ids[: len(rule)] == rule), ("unknown", 1))
        names += [n for n in re.split(" +(?:AND|OR) +", name.format(sentences[at][1]), flags=re.IGNORECASE) if n]
        at += used
    return names


def find_licenses(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: the licences it names, in order of appearance, and its known sentences.

    A licence that a text says it is not under is left out.  A null text has none; repeated
    rows give repeated results, an empty table gives none; other columns are not read.
    """

    def scan(text: str | None) -> tuple:
        sentences = sentence_ids(text or "")
        return list(dict.fromkeys(license_names(sentences))), [name for name, _ in sentences]

    results = {"licenses": "array<string>", "sentences": "array<string>"}
    return map_values(docs.select(id_col, text_col), text_col, results, lambda: scan)
