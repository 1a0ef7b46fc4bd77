import re

from tests.llm.corpora import documents
from thermocline.llm.license_scan import STATEMENTS, scan_licenses

TEXTS = [
    "Released under the MIT License.", "mit-license, MIT  LICENSE; mit_license", "gnu general public license general public license",
    "GNU General\nPublic\tLicense v3 & Apache License, CC BY-NC 4.0", "cc bye", "aCC BY", "ÉMIT license", "mit licenseé", "", None, " .,;", "license",
    "license " * 3000 + "apache license", "MIT LICENſE", "cc by " * 50, "mit liKense",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "Mozilla Public License",
]


def expected(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = sorted((k, s.key) for s in STATEMENTS for n in [len(s.key.split())] for k in range(len(words) - n + 1)
                    if words[k:k + n] == s.key.split())
    return len(words), places


def test_places_equal_a_plain_search(spark):
    rows = scan_licenses(documents(spark, TEXTS)).collect()
    found = {r.doc_id: (r.n_words, sorted((p.start, p.key) for p in r.places)) for r in rows}
    assert found == {k: expected(t) for k, t in enumerate(TEXTS)}


def test_share_tells_how_much_of_a_statement_is_there(spark):
    rows = {r.doc_id: r.places for r in scan_licenses(documents(spark, TEXTS)).collect()}
    assert [p.share for p in rows[16] if p.label == "mit"] == [1.0]
    assert 0 < rows[17][0].share < 1


def test_plan_stays_in_the_engine_and_empty_tables_are_fine(spark, capsys):
    found = scan_licenses(documents(spark, TEXTS).where("doc_id < 0"))
    assert found.collect() == []
    found.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
