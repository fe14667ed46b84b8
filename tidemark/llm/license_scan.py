"""Licence detection by sentences and ordered rules.

Sentences are normalised and mapped to identifiers of the known licence sentences
in them; comments and reflowed texts can have several between two full stops.
The identifiers of a text, in order, are then matched against licence rules, the
most specific first.  A rule names the sentences that must follow one another;
sentences it does not know may stand between them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import read_input

#: Words up to the name of another licence.
_ON = r"(?:(?!\b(?:public|mit|apache|bsd|isc) license\b).)*?"
#: Licences known by their name and version: SPDX name without the version, and the name in words.
NAMED = (
    ("AFL", "academic free license"),
    ("Artistic", "artistic license"),
    ("BSL", "boost software license"),
    ("CDDL", "common development and distribution license"),
    ("CPL", "common public license"),
    ("ECL", "educational community license"),
    ("EPL", "eclipse public license"),
    ("EUPL", "european union public licen[cs]e"),
    ("LPPL", "latex project public license"),
    ("MulanPSL", "mulan permissive software license"),
    ("ODbL", "open database license"),
    ("OFL", "(?:sil )?open font license"),
    ("OSL", "open software license"),
    ("PSF", "python software foundation license"),
    ("ZPL", "zope public license"),
)
#: Identifier and pattern of each known sentence, after normalising, the most specific first.  A group is the version.
SENTENCES = (
    ("spdx", r"spdx license identifier (_|.+)"),
    ("apache", r"\bapache license,? version (\d(?:\.\d)?)"),
    ("apache-compliance", r"you may not use this file except in compliance with the license"),
    ("gfdl-later", rf"gnu free documentation license {_ON}(?:version )?(\d(?:\.\d)?){_ON} any later version"),
    ("gfdl", r"gnu free documentation license,? version (\d(?:\.\d)?)"),
    ("lgpl-later", rf"gnu lesser general public license {_ON}(?:version )?(\d(?:\.\d)?){_ON} any later version"),
    ("agpl-later", rf"gnu affero general public license {_ON}(?:version )?(\d(?:\.\d)?){_ON} any later version"),
    ("gpl-later", rf"gnu general public license {_ON}(?:version )?(\d(?:\.\d)?){_ON} any later version"),
    ("lgpl", rf"gnu lesser general public license,? (?:as published {_ON})?version (\d(?:\.\d)?)"),
    ("agpl", rf"gnu affero general public license,? (?:as published {_ON})?version (\d(?:\.\d)?)"),
    ("gpl", rf"gnu general public license,? (?:as published {_ON})?version (\d(?:\.\d)?)"),
    ("mpl", r"mozilla public license,? (?:version|v) ?(\d(?:\.\d)?)"),
    *((name, rf"\b{words} (?:{name.lower()} )?(?:version |v ?)?(\d(?:\.\d)?)") for name, words in NAMED),
    ("unlicense", r"free and unencumbered software released into the public domain"),
    ("wtfpl", r"do what the fuck you want to public license"),
    ("ms-pl", r"\bmicrosoft public license\b"),
    ("zlib-origin", r"origin of this software must not be misrepresented"),
    ("zlib-altered", r"altered source versions must be plainly marked as such"),
    ("json-good", r"the software shall be used for good not evil"),
    ("postgresql", r"permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement"),
    ("cc0", r"\bcc0\b|dedicated .*? to the public domain"),
    ("cc", r"\bcc (by(?: nc)?(?: sa| nd)? \d\.\d)"),
    ("mit-name", r"\bmit license\b"),
    ("permission-grant", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("permission-notice", r"this permission notice shall be included in all copies"),
    ("zero-grant", r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted(?! provided)"),
    ("isc-grant", r"permission to use copy modify and or distribute this software for any purpose"),
    ("bsd-source", r"redistributions of source code must retain the above copyright notice"),
    ("bsd-binary", r"redistributions in binary form must reproduce the above copyright notice"),
    ("bsd-adverts", r"all advertising materials mentioning features or use of this software must display"),
    ("bsd-endorse", r"neither the name of .*? may be used to endorse or promote products"),
    ("bsd-name", r"\b([23]) clause bsd license"),
    ("apache-basis", r"distributed under the license is distributed on an as is basis"),
    ("unknown", r"\b(?:licensed|released|distributed) under\b(?:.*?\b(?:license|licence)\b|.*?\bterms\b)"),
)
#: Licence and the sentences that show it, most specific first; ``{}`` is the version found.
RULES = (
    ("{}", ("spdx",)),
    ("BSD-4-Clause", ("bsd-source", "bsd-binary", "bsd-adverts", "bsd-endorse")),
    ("BSD-3-Clause", ("bsd-source", "bsd-binary", "bsd-endorse")),
    ("BSD-2-Clause", ("bsd-source", "bsd-binary")),
    ("BSD-{}-Clause", ("bsd-name",)),
    ("JSON", ("permission-grant", "permission-notice", "json-good")),
    ("MIT", ("mit-name", "permission-grant", "permission-notice")),
    ("MIT", ("permission-grant", "permission-notice")),
    ("MIT", ("mit-name",)),
    ("0BSD", ("zero-grant",)),
    ("ISC", ("isc-grant",)),
    ("Zlib", ("zlib-origin", "zlib-altered")),
    ("PostgreSQL", ("postgresql",)),
    ("Unlicense", ("unlicense",)),
    ("WTFPL", ("wtfpl",)),
    ("MS-PL", ("ms-pl",)),
    ("Apache-{}", ("apache", "apache-compliance")),
    ("Apache-{}", ("apache",)),
    ("GPL-{}-or-later", ("gpl-later",)),
    ("LGPL-{}-or-later", ("lgpl-later",)),
    ("AGPL-{}-or-later", ("agpl-later",)),
    ("GFDL-{}-or-later", ("gfdl-later",)),
    ("GFDL-{}-only", ("gfdl",)),
    ("LGPL-{}-only", ("lgpl",)),
    ("AGPL-{}-only", ("agpl",)),
    ("GPL-{}-only", ("gpl",)),
    ("MPL-{}", ("mpl",)),
    *((f"{name}-{{}}", (name,)) for name, _ in NAMED),
    ("CC0-1.0", ("cc0",)),
    ("CC-{}", ("cc",)),
    ("unrecognised", ("unknown",)),
)
#: A text with none of these words has no known sentence.
_HINTS = ("licen", "permission", "redistribution", "endorse", "public domain", "misrepresented", "cc0", "cc by", "cc-by")
_SENTENCE = re.compile(r"[^\s].*?(?:[.!?](?=\s)|\n\s*\n|$)", re.S)
_SPDX = re.compile(r"SPDX-License-Identifier:\s*(\(*[\w.+-]+\)*(?: (?:OR|AND|WITH) \(*[\w.+-]+\)*)*)", re.I)
_NOISE = re.compile(r"(?<!\d)\.|\.(?!\d)|[^\w.,]+|,")
_KNOWN = [(name, re.compile(pattern)) for name, pattern in SENTENCES]


def known_sentences(text: str) -> list[tuple[str, str, int, int]]:
    """Identifier and version of every known licence sentence of a text, in order, and where its sentence starts and ends.

    Where two overlap, the more specific one counts.
    """
    folded = text.lower()
    if not any(hint in folded for hint in _HINTS):
        return []
    found = []
    for match in _SENTENCE.finditer(text):
        written = iter(_SPDX.findall(match[0]))
        plain = _SPDX.sub(" spdx license identifier _ ", match[0])
        sentence = " ".join(_NOISE.sub(" ", plain.lower()).split())
        hits: list[tuple[int, int, str, str]] = []
        for name, pattern in _KNOWN:
            for hit in pattern.finditer(sentence):
                version = (hit[1] or "") if pattern.groups else ""
                if name == "spdx" and version == "_":
                    version = next(written, version)
                if all(hit.end() <= start or end <= hit.start() for start, end, _, _ in hits):
                    hits.append((*hit.span(), name, version))
        found += [(name, version, match.start(), match.end()) for _, _, name, version in sorted(hits)]
    return found


def licenses_of(sentences: list[tuple[str, str]]) -> list[str]:
    """Apply the rules to sentence identifiers with versions; each sentence serves one rule."""
    left = list(enumerate(sentences))
    found: list[tuple[int, str]] = []
    for name, wanted in RULES:
        while True:
            at, used = 0, []
            for i, (place, (sentence, _)) in enumerate(left):
                if at < len(wanted) and sentence == wanted[at]:
                    used.append(i)
                    at += 1
            if at < len(wanted):
                break
            version = left[used[0]][1][1]
            version = version.upper().replace(" ", "-") if name.startswith("CC-") else version
            if version.isdigit() and not name.startswith("BSD"):
                version += ".0"
            found.append((left[used[0]][0], name.format(version)))
            left = [x for i, x in enumerate(left) if i not in used]
    return list(dict.fromkeys(name for _, name in sorted(found)))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licences that each whole text declares, in the order of their first sentence.

    Returns the id, ``licenses`` (SPDX names, or ``unrecognised``) and ``sentences`` with the place
    of each in the text.  A null, empty or licence-free text has empty lists.
    """
    spans = pa.list_(pa.struct([("sentence", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [known_sentences(t.as_py() or "") for t in batch["text"]]
            names = [licenses_of([(name, version) for name, version, _, _ in f]) for f in found]
            places = [[{"sentence": n, "start": a, "end": b} for n, _, a, b in f] for f in found]
            columns = [batch["id"], pa.array(names, pa.list_(pa.string())), pa.array(places, spans)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "licenses", "sentences"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, licenses array<string>, sentences array<struct<sentence:string,start:bigint,end:bigint>>"
    return rows.mapInArrow(scan, schema).withColumnRenamed("id", id_col)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences declared in every document."""
    return scan_licenses(read_input(spark, folder, "documents"))
