"""Licence scan against a plain search for phrases, and notices with small changes."""

import random
import re

import pytest

from crashlens.llm.licenses import FAMILY_PHRASES, MIN_SHARE, NOTICES, SPDX_IDENTIFIERS, license_scan


def phrases(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    found = [(i, label) for phrase, label in FAMILY_PHRASES.items() for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
    places = [i for i, _ in found]
    return len(words), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in found}))


TEXTS = [None, "", "Released under the MIT License.", "CC-BY cc by CC\nBY-NC", "the mit\x00license", "mit licenses", "émit license", "GNU General Public License " * 3,
         "x. Licensed under the Apache License, Version 2.0. y", "apache", "mit", "license apache license", "Licensed under CC BY-NC 4.0."]


def test_base_phrases(spark, small_dir):
    texts = TEXTS + [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("text").collect()]
    table = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    found = license_scan(table).collect()
    assert len(found) == len(texts)
    for r in found:
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == phrases(texts[r.doc_id])
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_notices_are_found_with_small_changes_only(spark):
    notice = "Permission is hereby granted, free of charge, to any person obtaining a copy of this program and associated documentation files (the \"Program\"), to deal in the {} without restriction"
    texts = ["word " * 50 + notice.format("Software") + " more", notice.format("Software")[60:], "without restriction", "unrelated words", "restriction " * 2000]
    found = {r.doc_id: r for r in license_scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert found[0].labels == "mit" and 0.8 <= found[0].score < 1 and found[0].n_base == 0
    assert [found[i].labels for i in (1, 2, 3, 4)] == [""] * 4


def test_a_text_with_all_notices_gets_every_label(spark):
    joined = "\n\n".join(f"{text}.\nThe mandatory words: {phrase}." for _, phrase, text in NOTICES)
    common = [text for label, _, text in NOTICES if label in ("apache-2.0", "gpl-3.0")] * 5
    table = spark.createDataFrame(list(enumerate([joined, *common])), "doc_id long, text string")
    found = {r.doc_id: r for r in license_scan(table).collect()}
    assert {label for label, _, _ in NOTICES} <= set(found[0].labels.split(",")) and found[0].score == 1


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())


def compared_everywhere(text):
    """Labels and best share, from every notice at every place of a text."""
    words, found = split(text), {}
    named = [(name.lower(), f"SPDX-License-Identifier: {name}") for name in SPDX_IDENTIFIERS]
    for label, phrase, notice in NOTICES + [(label, line, line) for label, line in named]:
        phrase, notice = split(phrase), split(notice)
        if any(words[i:i + len(phrase)] == phrase for i in range(len(words))):
            for begin in range(-len(notice), len(words)):
                same = sum(0 <= begin + i < len(words) and words[begin + i] == word for i, word in enumerate(notice))
                if same / len(notice) >= MIN_SHARE:
                    found[label] = max(found.get(label, 0), same / len(notice))
    return set(found), max(found.values(), default=0)


def test_changed_notices_are_found_as_by_comparing_everywhere(spark):
    # Notices with words changed, cut or added on purpose for this test.
    draw = random.Random(6)
    texts = []
    for _, phrase, notice in NOTICES * 6:
        words = notice.split()
        for _ in range(draw.randrange(len(words) // 3 + 1)):
            words[draw.randrange(len(words))] = draw.choice(["the", "license", "software", "changed"])
        cut = draw.choice([0, 0, 1, 3])
        texts.append(" ".join(["the license"] * draw.randrange(3) + words[cut:] + draw.choice([[], [phrase], words])))
    found = license_scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len({r.labels for r in found}) > 10
    for r in found:
        labels, score = compared_everywhere(texts[r.doc_id])
        assert set(filter(None, r.labels.split(","))) == labels | set(filter(None, r.base_labels.split(",")))
        assert r.score == pytest.approx(score)


def test_names_and_identifiers(spark):
    texts = {"GNU Lesser General Public License v2.1": "lgpl", "# SPDX-License-Identifier: Apache-2.0": "apache-2.0", "SPDX-License-Identifier: MIT": "mit",
             "SPDX-License-Identifier: unknown": "", "Apache-2.0": ""}
    found = license_scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {list(texts)[r.doc_id]: r.labels for r in found} == texts


def test_empty_table(spark):
    assert license_scan(spark.createDataFrame([], "doc_id long, text string")).collect() == []
