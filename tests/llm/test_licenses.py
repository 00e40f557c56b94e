import re

from batterbox.llm import licenses
from batterbox.llm.licenses import PHRASES, license_notices, notices, signature_rules

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TEXTS = [
    "Licensed under the Apache License, Version 2.0.", "Released under the MIT License. MIT-license! smit license, mit licenses",
    "This work is licensed under the GNU General Public License, version 3.", "Licensed under CC BY-NC 4.0.", None, "", "\n",
    "SPDX-License-Identifier: LGPL-2.1-or-later", "Mit Lizenz und cc, by", "É cc by É\x7fapache\tlicense " * 3000, "x" * 200_000, "The BSD 3-clause licence",
]


def _places(text):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), text or "")][0]
    words = WORD.findall(words)
    return words, sorted((i, label) for p, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split())


def test_phrases_equal_a_search_word_by_word(spark, scratch_dir):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, TEXTS[0], "x")], "doc_id long, text string, notices string")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    for row in license_notices(spark, scratch_dir).collect():
        words, places = _places(TEXTS[row.doc_id or 0])
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, row.base_labels.split(","))) <= set(filter(None, row.labels.split(",")))
        assert 0 <= row.score <= 1


def test_longer_and_surer_detections_suppress_those_within():
    found = lambda text: {n[0] for n in notices(text)[1] if not n[3]}
    assert [found(TEXTS[i]) for i in (0, 2, 3, 7, 8, 11)] == [
        {"apache-2.0"}, {"gpl-3.0"}, {"cc-by-nc-4.0"}, {"lgpl-2.1"}, {"cc-by"}, {"bsd-3-clause"}]
    assert found("Apache License 2.0 or the MIT License") == {"apache-2.0", "mit"}


def test_wording_short_names_and_joined_identifiers():
    found = lambda text: {n[0] for n in notices(text)[1]}
    for text, labels in {
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": {"mit"},
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy": {"bsl-1.0"},
        "Redistribution and use in source and binary forms, with or without modification": {"bsd"},
        "GPLv3": {"gpl-3.0"}, "under LGPLv3 or LGPLv2.1+": {"lgpl-3.0", "lgpl-2.1"}, "licensed under Apache 2.0": {"apache-2.0"},
        "It is MIT licensed.": {"mit"}, "released under the terms of the MIT or ISC": {"mit"}, "SPDX-License-Identifier: MIT OR Apache-2.0": {"mit", "apache-2.0"},
        "SPDX-License-Identifier: (GPL-2.0-or-later WITH Classpath-exception-2.0) AND BSD-3-Clause": {"gpl-2.0", "bsd-3-clause"},
        "Apache 2.4.1 runs under Linux": set(), "Das geht mit Apache 2": set(),
    }.items():
        assert found(text) == labels, text


def test_every_sentence_passes_the_markers():
    for _, keyword, _ in licenses.SENTENCES:
        assert keyword.encode() in licenses.MARKERS


def test_every_rule_can_pass_its_keyword_gate():
    assert len(signature_rules()) > 200
    for label, _, _, versions in licenses.LICENSES:
        tag = f"SPDX-License-Identifier: {label}" + (f"-{versions.split()[-1]}" if versions else "")
        assert tag.split(": ")[1] in {n[0] for n in notices(tag)[1]}
