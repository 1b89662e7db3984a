import random
import re

from faregauge.llm.licenses import NOTICES, PHRASES, license_report


def plain(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(k, label) for phrase, label in PHRASES.items() for k in range(len(words))
             if words[k : k + len(phrase.split())] == phrase.split()]
    places = [k for k, _ in found]
    return (len(words), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in found})))


def test_phrases_match_plain_python(spark):
    rng = random.Random(1)
    parts = ["CC", "by", "cc-BY", " General public", " license", "all", "rights", " Reserved.", "é", "\n", ", ", " ", "x9"]
    texts = [None, "", "cc by cc by"] + ["".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(40)) for _ in range(200)]
    rows = license_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: tuple(r[1:6]) for r in rows} == {k: plain(t) for k, t in enumerate(texts)}


def test_notices_are_found_with_small_changes(spark):
    texts = ["Intro words.\nReleased under the MIT License.", "x Licensed under CC BY-NC 4.0 y",
             "Redistribution and use in source and compiled binary forms, with or without modification, are permitted "
             "provided that the following conditions are met:", "the mit license was released by someone under pressure"]
    rows = license_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["labels"] for r in rows} == {0: "mit", 1: "cc-by,cc-by-nc-4.0", 2: "bsd", 3: ""}
    assert {r["doc_id"]: r["score"] for r in rows}[3] == 0


def test_notices_are_told_from_their_neighbours(spark):
    cases = [(f"Some words before. {text}. And after.", label) for label, texts in NOTICES.items() for text in texts]
    creative = "This work is licensed under a Creative Commons Attribution{} International License"
    gpl = NOTICES["gpl-3.0"][1]
    cases += [(creative.format("-NonCommercial-ShareAlike 4.0"), ""), (creative.format(" 3.0"), ""),
              (creative.format("-Non-Commercial 4.0"), "cc-by-nc-4.0"), (gpl.replace("version 3", "version 2"), ""),
              (gpl.replace("GNU", "GNU Lesser"), ""), (gpl.replace("GNU", "GNU Affero"), ""),
              (NOTICES["gpl-3.0"][0].replace("3", "2"), ""), (NOTICES["mpl-2.0"][0].replace("2.0", "1.1"), "")]
    rows = license_report(spark.createDataFrame([(k, t) for k, (t, _) in enumerate(cases)], "doc_id long, text string")).collect()
    found = {r["doc_id"]: ",".join(x for x in r["labels"].split(",") if x not in PHRASES.values()) for r in rows}
    assert found == {k: label for k, (_, label) in enumerate(cases)}


def test_odd_rows(odd_documents):
    assert license_report(odd_documents).count() == 10
    assert license_report(odd_documents.limit(0)).count() == 0
