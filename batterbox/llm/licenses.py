"""Licence notices in texts, found by ordered signature rules.

Every licence below yields several rules: its identifier tag, its name with each version, a grant under its name, and its
name. More rules know licences by sentences of their wording and by short names such as "gplv3". A rule's regular expression runs only where its keyword occurs. Of overlapping detections, one that lies within another
of the same or a higher priority is dropped, so "gpl version 3" is not reported as "gpl" too.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batterbox.llm.tables import small_batches
from batterbox.sources.tables import read_table

#: Phrases that always count, whatever the signature rules make of them.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Label, keyword, name as a regular expression over lower-case words, versions.
LICENSES = (
    ("gpl", "g", r"(?:gnu )?general public licen[sc]e|gnu gpl|gpl licen[sc]e|gpl(?= v?\d)", "1.0 2.0 3.0"),
    ("lgpl", "l", r"(?:gnu )?(?:lesser|library) general public licen[sc]e|gnu lgpl|lgpl", "2.0 2.1 3.0"),
    ("agpl", "a", r"(?:gnu )?affero general public licen[sc]e|gnu agpl|agpl", "1.0 3.0"),
    ("gfdl", "free doc", r"(?:gnu )?free documentation licen[sc]e", "1.1 1.2 1.3"),
    ("apache", "apache", r"apache (?:software )?licen[sc]e", "1.0 1.1 2.0"),
    ("mit", "mit licen", r"mit licen[sc]e", ""),
    ("mit-0", "attribution", r"mit no attribution(?: licen[sc]e)?", ""),
    ("bsd", "bsd", r"(?:new |modified |simplified )?bsd(?: style)? licen[sc]e", ""),
    ("bsd-2-clause", "bsd", r"bsd (?:2|two) clause(?: licen[sc]e)?|(?:2|two) clause bsd(?: licen[sc]e)?", ""),
    ("bsd-3-clause", "bsd", r"bsd (?:3|three) clause(?: licen[sc]e)?|(?:3|three) clause bsd(?: licen[sc]e)?", ""),
    ("bsd-4-clause", "bsd", r"bsd (?:4|four) clause(?: licen[sc]e)?|(?:4|four) clause bsd(?: licen[sc]e)?", ""),
    ("0bsd", "bsd", r"(?:0|zero) clause bsd(?: licen[sc]e)?|bsd zero clause licen[sc]e", ""),
    ("isc", "isc licen", r"isc licen[sc]e", ""),
    ("mpl", "mozilla", r"mozilla public licen[sc]e", "1.0 1.1 2.0"),
    ("epl", "eclipse", r"eclipse public licen[sc]e", "1.0 2.0"),
    ("edl", "eclipse", r"eclipse distribution licen[sc]e", "1.0"),
    ("cpl", "common public", r"common public licen[sc]e", "1.0"),
    ("ipl", "ibm", r"ibm public licen[sc]e", "1.0"),
    ("cddl", "common development", r"common development and distribution licen[sc]e", "1.0 1.1"),
    ("eupl", "european union", r"european union public licen[sc]e", "1.0 1.1 1.2"),
    ("cecill", "cecill", r"cecill(?: free software)?(?: licen[sc]e)?", "1.0 1.1 2.0 2.1"),
    ("artistic", "artistic", r"artistic licen[sc]e", "1.0 2.0"),
    ("afl", "academic free", r"academic free licen[sc]e", "1.1 1.2 2.0 2.1 3.0"),
    ("osl", "open software", r"open software licen[sc]e", "1.0 1.1 2.0 2.1 3.0"),
    ("bsl", "boost", r"boost software licen[sc]e", "1.0"),
    ("busl", "business source", r"business source licen[sc]e", "1.1"),
    ("sspl", "server side", r"server side public licen[sc]e", "1.0"),
    ("elastic", "elastic", r"elastic licen[sc]e", "2.0"),
    ("ms-pl", "microsoft", r"microsoft public licen[sc]e", ""),
    ("ms-rl", "microsoft", r"microsoft reciprocal licen[sc]e", ""),
    ("mulanpsl", "mulan", r"mulan permissive software licen[sc]e", "1.0 2.0"),
    ("ofl", "open font", r"(?:sil )?open font licen[sc]e", "1.0 1.1"),
    ("zlib", "zlib", r"zlib(?: libpng)? licen[sc]e", ""),
    ("libpng", "libpng", r"libpng licen[sc]e", "2.0"),
    ("psf", "python", r"python (?:software foundation )?licen[sc]e", "2.0"),
    ("php", "php licen", r"php licen[sc]e", "3.0 3.01"),
    ("zpl", "zope", r"zope public licen[sc]e", "1.1 2.0 2.1"),
    ("lppl", "latex", r"latex project public licen[sc]e", "1.0 1.1 1.2 1.3"),
    ("postgresql", "postgresql licen", r"postgresql licen[sc]e", ""),
    ("openssl", "openssl licen", r"openssl licen[sc]e", ""),
    ("ncsa", "ncsa", r"(?:university of illinois )?ncsa open source licen[sc]e", ""),
    ("wtfpl", "wtfpl", r"wtfpl", "1.0 2.0"),
    ("unlicense", "unlicen", r"(?:the )?unlicen[sc]e", ""),
    ("odbl", "open database", r"open database licen[sc]e", "1.0"),
    ("odc-by", "open data commons", r"open data commons attribution licen[sc]e", "1.0"),
    ("pddl", "public domain ded", r"(?:open data commons )?public domain dedication and licen[sc]e", "1.0"),
    ("cc0", "cc0", r"cc0", "1.0"),
    ("cc-by", "c", r"cc by|creative commons attribution(?: licen[sc]e)?(?! (?:non|no|share))", "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by-sa", "c", r"cc by sa|creative commons attribution share ?alike", "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by-nd", "c", r"cc by nd|creative commons attribution no ?deriv(?:ative)?s?(?: works)?", "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by-nc", "c", r"cc by nc|creative commons attribution non ?commercial", "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by-nc-sa", "c", r"cc by nc sa|creative commons attribution non ?commercial share ?alike", "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by-nc-nd", "c", r"cc by nc nd|creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?",
     "1.0 2.0 2.5 3.0 4.0"),
)
GRANT = r"(?:licen[sc]ed|released|distributed|available|provided|published) under (?:the )?(?:terms of the )?"
#: Label, keyword, sentence of the licence's own wording or of its usual notice.
SENTENCES = (
    ("mit", "hereby granted", r"permission is hereby granted free of charge(?! to any person or organi[sz]ation)"),
    ("bsl-1.0", "hereby granted", r"permission is hereby granted free of charge to any person or organi[sz]ation obtaining a copy"),
    ("ofl", "font software", r"permission is hereby granted free of charge to any person obtaining a copy of the font software"),
    ("isc", "hereby granted", r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is "
                              r"hereby granted provided that"),
    ("0bsd", "hereby granted", r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is "
                               r"hereby granted(?! provided)"),
    ("postgresql", "written agreement", r"for any purpose without fee and without a written agreement is hereby granted"),
    ("bsd", "redistribution and use", r"redistribution and use in source and binary forms"),
    ("bsd-3-clause", "endorse or promote", r"neither the names? of (?:\S+ ){1,20}may be used to endorse or promote products"),
    ("bsd-4-clause", "advertising materials", r"all advertising materials mentioning features or use of this software must display"),
    ("apache-2.0", "compliance with the licen", r"you may not use this file except in compliance with the licen[sc]e"),
    ("gpl-2.0", "take away your freedom", r"the licenses for most software are designed to take away your freedom"),
    ("gpl-3.0", "free copyleft", r"the gnu general public license is a free copyleft license for software"),
    ("agpl-3.0", "free copyleft", r"the gnu affero general public license is a free copyleft license for software"),
    ("zlib", "plainly marked", r"altered source versions must be plainly marked as such"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("wtfpl", "what the fuck", r"do what the fuck you want to public license"),
    ("artistic", "artistic control", r"the copyright holder maintains some semblance of artistic control"),
    ("openssl", "openssl project", r"this product includes software developed by the openssl project"),
)
#: Licences known by a short name: "gplv3", "apache 2.0", "mit licensed", "released under bsd".
SHORT_NAMES = ("gpl", "lgpl", "agpl", "apache", "mit", "bsd", "isc", "mpl", "epl", "cddl", "eupl")
#: What any text with a rule's match contains.
MARKERS = (b"licen", b"cc by", b"cc0", b"gpl", b"wtfpl", b"cecill", b"spdx", b"creative commons", b"clause bsd", b"bsd ",
           b"mit no attribution", b" apache", b" mpl", b" epl", b" cddl", b" eupl", b"under mit ", b"the mit ", b"under isc ",
           b"the isc ",
           *sorted({keyword.encode() for _, keyword, _ in SENTENCES}))


class Rule(NamedTuple):
    label: str
    keyword: bytes
    pattern: re.Pattern[bytes]
    priority: int
    score: float


class Detection(NamedTuple):
    label: str
    start: int
    end: int
    priority: int
    score: float


def _pattern(words: str) -> re.Pattern[bytes]:
    return re.compile(f"(?<= )(?:{words})(?= )".encode())


@lru_cache(maxsize=1)
def signature_rules() -> tuple[Rule, ...]:
    """All rules, the most telling first."""
    rules = []
    for label, keyword, name, versions in LICENSES:
        key, name = keyword.encode(), f"(?:{name})"
        tag = re.sub(r"\W", " ", label)
        rules.append(Rule(label, b"spdx", _pattern(rf"spdx license identifier {tag}(?: only| or later)?"), 4, 1.0))
        for version in versions.split():
            major, minor = version.split(".")
            number = rf"{major} {minor}" + ("|" + major if minor == "0" else "")
            exact = f"{label}-{version}"
            rules.append(Rule(exact, b"spdx", _pattern(
                rf"spdx license identifier {tag} {major} {minor}(?: only| or later)?"), 5, 1.0))
            rules.append(Rule(exact, key, _pattern(
                rf"(?:{GRANT})?{name}(?: licen[sc]e)? (?:version |v )?v?(?:{number})(?! \d)"), 3, 0.95))
        rules.append(Rule(label, key, _pattern(GRANT + name), 2, 0.9))
        rules.append(Rule(label, key, _pattern(name), 1, 0.7))
        if label in SHORT_NAMES:
            short = f" {label}".encode()
            for version in versions.split():
                major, minor = version.split(".")
                # Apache 2 is a web server too
                number = rf"{major} {minor}" + ("|" + major if minor == "0" and label != "apache" else "")
                rules.append(Rule(f"{label}-{version}", short, _pattern(
                    rf"(?:{GRANT})?{label} ?(?:version |v ?)?(?:{number})(?! \d)(?: licen[sc]ed?)?"), 3, 0.9))
            rules.append(Rule(label, short, _pattern(rf"{GRANT}{label}|{label} licen[sc]ed"), 2, 0.8))
    rules += [Rule(label, keyword.encode(), _pattern(sentence), 3, 0.95) for label, keyword, sentence in SENTENCES]
    return tuple(sorted(rules, key=lambda r: -r.priority))


@lru_cache(maxsize=1)
def _identifiers() -> tuple[dict[bytes, str], re.Pattern[bytes], re.Pattern[bytes]]:
    """Labels by identifier, a pattern for one identifier and one for a whole tag, which may join several by "and" and "or"."""
    labels = {re.sub(r"\W", " ", name).encode(): name for label, _, _, versions in LICENSES
              for name in (label, *(f"{label}-{v}" for v in versions.split()))}
    one = "|".join(sorted((k.decode() for k in labels), key=len, reverse=True))
    item = rf"(?:{one}|\S+(?: \d+)*)(?: only| or later)?(?: with (?:\S+ ){{1,4}}?exception(?: \d+)*)?"
    return labels, _pattern(one), _pattern(rf"spdx license identifier {item}(?: (?:and|or) {item})*")


def _tagged(text: bytes) -> Iterator[Detection]:
    """Every licence that the identifier tags in ``text`` name."""
    labels, one, whole = _identifiers()
    for tag in whole.finditer(text):
        for m in one.finditer(text, tag.start() + len("spdx license identifier"), tag.end() + 1):
            yield Detection(labels[m[0]], m.start(), m.end(), 5 if "." in labels[m[0]] else 4, 1.0)


def detect(text: bytes) -> list[Detection]:
    """Detections in lower-case words, with one space around each, that no other one covers."""
    if not any(m in text for m in MARKERS):
        return []
    known: dict[bytes, bool] = {}
    found = list(_tagged(text)) if b"spdx" in text else []
    for rule in signature_rules():
        if known.setdefault(rule.keyword, rule.keyword in text):
            found += [Detection(rule.label, m.start(), m.end(), rule.priority, rule.score) for m in rule.pattern.finditer(text)]
    kept: list[Detection] = []
    for _, level in groupby(sorted(found, key=lambda d: (-d.priority, d.start, -d.end)), key=lambda d: d.priority):
        kept.sort(key=lambda d: d.start)
        starts, furthest = [d.start for d in kept], np.maximum.accumulate([d.end for d in kept] or [0])
        reach = -1
        for d in level:
            above = bisect_right(starts, d.start)
            if d.end > reach and not (above and furthest[above - 1] >= d.end):
                kept.append(d)
                reach = d.end
    return sorted(kept, key=lambda d: (d.start, d.label))


#: Lower-cases A-Z and turns every other ASCII character that is no letter or digit into a space.
_WORDS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
_PHRASE_PATTERNS = {label: _pattern(phrase) for phrase, label in PHRASES.items()}
_NOTICE = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("phrase", pa.bool_()),
                     ("score", pa.float64())])


def notices(text: str | None) -> tuple[int, list[tuple]]:
    """Number of words, and every notice: label, first and last word, whether it is one of ``PHRASES``, score."""
    words = (text or "").encode().translate(_WORDS).split()
    joined = b" " + b" ".join(words) + b" "
    if not any(m in joined for m in MARKERS):
        return len(words), []
    phrases = [(label, m.start(), m.end(), True, 0.5) for label, p in _PHRASE_PATTERNS.items() for m in p.finditer(joined)]
    found = phrases + [(d.label, d.start, d.end, False, d.score) for d in detect(joined)]
    spaces = np.flatnonzero(np.frombuffer(joined, dtype=np.uint8) == 32)
    word = lambda at: int(np.searchsorted(spaces, at)) - 1
    return len(words), [(label, word(a), word(b - 1), base, score) for label, a, b, base, score in found]


def scan_licenses(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, notices) for every row; null texts have no words."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            scanned = [notices(t.as_py()) for t in batch.column(1)]
            found = [[dict(zip(("label", "first_word", "last_word", "phrase", "score"), n)) for n in many] for _, many in scanned]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([n for n, _ in scanned], pa.int64()), pa.array(found, pa.list_(_NOTICE))],
                names=["doc_id", "n_words", "notices"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return small_batches(docs.select("doc_id", "text")).mapInArrow(
        batches, f"doc_id {kind}, n_words long, "
                 "notices array<struct<label:string,first_word:long,last_word:long,phrase:boolean,score:double>>")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of every document, and where the fixed phrases stand."""
    found = scan_licenses(read_table(spark, folder, "documents"))
    base = F.filter("notices", lambda n: n["phrase"])
    joined = lambda notices: F.array_join(F.array_sort(F.array_distinct(notices["label"])), ",")
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(base["first_word"]).alias("first_word"),
        F.array_max(base["first_word"]).alias("last_word"), joined(base).alias("base_labels"),
        joined(F.col("notices")).alias("labels"), F.coalesce(F.array_max("notices.score"), F.lit(0.0)).alias("score"))
