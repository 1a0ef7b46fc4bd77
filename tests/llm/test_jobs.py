"""Jobs over whole tables against plain Python, on small and on irregular tables."""

import hashlib
import re
from zlib import crc32

import pyarrow.parquet as pq
import pytest

from thermocline.llm import jobs

PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
KINDS = {
    "assign": (re.compile(r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|"""
                          r"""[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 1, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 32),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def documents(folder):
    return [(d["doc_id"], d["text"] or "") for d in pq.read_table(f"{folder}/documents.parquet", columns=["doc_id", "text"]).to_pylist()]


def in_order(rows):
    return sorted(rows, key=repr)


def test_license_names(spark, folder, documents):
    def plain(doc_id, text):
        words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text))
        found = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
                 if words[i:i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in found]
        return (doc_id, len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in found})))

    got = jobs.license_report(spark, folder).collect()
    assert in_order(tuple(r)[:6] for r in got) == in_order(plain(*d) for d in documents)
    assert all(set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in got)


def test_secret_spans(spark, folder, documents):
    def plain(doc_id, text):
        spans = [(m.start(), k, m.end(), kind) for k, (kind, (pattern, group, least)) in enumerate(KINDS.items())
                 for m in pattern.finditer(text) if len(m[group]) >= least]
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans))
        return (doc_id, *(sum(s[3] == kind for s in spans) for kind in KINDS), hashlib.sha256(listed.encode()).hexdigest())

    got = jobs.secrets_report(spark, folder).collect()
    assert in_order(tuple(r)[:5] for r in got) == in_order(plain(*d) for d in documents)
    for r in got:
        assert len(re.findall(r"(?:^|,)(?:assign|access|hex):", r.spans)) == r.n_assign + r.n_access + r.n_hex


def test_folds_of_scores(spark, folder, documents):
    got = jobs.quality_scores(spark, folder).collect()
    assert in_order((r.doc_id, r.held_out) for r in got) == in_order((d, crc32(str(d).encode()) % 5 == 0) for d, _ in documents)
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3) for r in got)
