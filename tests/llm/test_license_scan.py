"""License scans against plain phrase matching, and templates on invented notices."""

import re

import numpy as np
import pyarrow as pa
import pytest

from ordertrail.llm.license_scan import TemplateAutomaton, scan_licenses
from ordertrail.llm.license_templates import TEMPLATES
from ordertrail.llm.words import ALPHANUMERIC, window_hashes, word_hashes

from .corpus import DOCS, rows, words

PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def _base(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(found))
              if found[i:i + len(phrase.split())] == phrase.split()]
    at = [i for i, _ in places]
    return len(found), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in places}))


def _scan(spark, texts, templates=TEMPLATES):
    df = spark.createDataFrame(rows(texts), DOCS).withColumnRenamed("source", "labels").repartition(3)
    return sorted(scan_licenses(df, PHRASES, templates).collect(), key=lambda r: str(r.doc_id))


def test_base_columns_equal_plain_matching(spark):
    fill = " ".join(words(40, 1))
    texts = [(1, None), (2, ""), (3, "MIT License"), (4, "mit"), (5, "license apache"), (6, "Apache-License, apache license"),
             (7, f"{fill} CC BY-NC {fill} GNU General\nPublic License.{fill} cc by"), (8, "cc byte"), (9, "é MIT License"),
             (10, "…"), (None, "mit license"), (3, "MIT License"), (11, " ".join(words(20000, 2)) + " mit license")]
    got = _scan(spark, texts)
    assert [(r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels)
            for r in got] == sorted(((i, *_base(t)) for i, t in texts), key=lambda r: str(r[0]))
    assert all(0 <= r.score <= 1 for r in got)


@pytest.mark.parametrize(("text", "labels"), [
    ("Licensed under CC BY-NC 4.0.", "cc-by,cc-by-nc-4.0"),
    ("This work is licensed under the GNU General Public License, version 3.", "gpl,gpl-3.0"),
    ("Licensed under the Apache License, Version 2.0.", "apache,apache-2.0"),
    ("Released under the terms of the MIT License.", "mit"),
    ("Licensed under the Apache Licence, Version 2.0.", ""),  # one word of the wording differs
    ("Lib is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
     "License as published by the Free Software Foundation, either version 3 of the License, or later.", "lgpl-3.0"),
])
def test_notices(spark, text, labels):
    (row,) = _scan(spark, {1: text})
    assert row.labels == labels


def test_optional_and_replaceable_regions():
    automaton = TemplateAutomaton({"x": ["grant to [[all [[good]] people]] of <<name>> the right"]}, reach=3)

    def found(text):
        own = word_hashes(pa.array([text]), kind=ALPHANUMERIC, lower=True)[0]
        seeds = np.flatnonzero(np.isin(window_hashes(own, 2), automaton.pairs))
        return automaton.passages(own, seeds.tolist())

    assert found("we grant to of A B C the right now") == [("x", 1, 9)]
    assert found("grant to all people of the right") == [("x", 0, 7)]
    assert found("grant to all good people of A the right") == [("x", 0, 9)]
    assert found("grant to all good of A the right") == found("grant to of A B C D the right") == []
    assert found("grant to of grant to of A the right") == [("x", 3, 9)]
    assert found("grant to of grant to of the right") == [("x", 0, 8)]
    assert found("grant to") == []
    with pytest.raises(ValueError, match="two words"):
        TemplateAutomaton({"x": ["<<name>> grants all"]})


def test_empty_table(spark):
    assert _scan(spark, []) == []
