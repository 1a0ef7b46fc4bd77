import random
import re

from pyspark.sql import functions as F

from tests.llm.corpora import documents, sentence
from thermocline.llm.secret_scan import EVERYTHING, RULES, find_secrets, redacted, trigram_query

# All credentials here are made up for the tests.
TEXTS = [
    'password = "hunter2hunter2"', "PASSWD: short", "secret: token = abcdefgh12", "api_key=abc.DEF-12345 apikey:'zzzzzzzzzz'",
    "é漢👍 token=" + "a1" * 20, "AKIA" + "B2" * 8, "AKIA" + "B2" * 5, "x" + "0f" * 16 + "g" + "0f" * 15, "", None,
    "-----BEGIN RSA PRIVATE KEY-----", "ghp_" + "a" * 36, "see https://user:pw@host/", "ſecret=abcdefghij", "tokens are words", "xoxb-1234567890ab",
]


def expected(text):
    found = []
    for number, rule in enumerate(RULES):
        found += [(m.start(), number, m.end(), rule.kind) for m in rule.compiled().finditer(text or "")
                  if len(m[rule.group]) >= rule.least]
    return [(kind, a, b) for a, _, b, kind in sorted(found)]


def test_spans_equal_plain_scans(spark):
    rng = random.Random(3)
    texts = TEXTS + [" ".join(rng.choices([t for t in TEXTS if t] + [sentence(rng, 20)], k=6)) for _ in range(40)]
    rows = find_secrets(documents(spark, texts)).collect()
    assert {r.doc_id: [tuple(s) for s in r.spans] for r in rows} == {k: expected(t) for k, t in enumerate(texts)}
    assert sum(len(r.spans) for r in rows) > 100


def test_every_match_satisfies_its_trigram_query():
    def holds(query, text):
        if query is EVERYTHING or isinstance(query, str):
            return query is EVERYTHING or query in text
        return (all if query[0] == "all" else any)(holds(q, text) for q in query[1])

    for pattern, matches, others in [
        ("api_?key", ["apikey", "api_key"], ["apixkey"]), ("(abc|xy+z)[0-9]def", ["abc1def", "xyyz2def"], ["abc", "de"]),
        ("(?:abcd){2}e*", ["abcdabcd"], ["abc"]), ("[0-9a-f]+", ["1"], []), ("ab[cd]e", ["abce", "abde"], ["abe"]), ("a?bc(def)?", ["bc", "abcdef"], []),
    ]:
        query = trigram_query(pattern)
        assert all(re.search(pattern, m) and holds(query, m) for m in matches)
        assert not any(holds(query, o) for o in others)


def test_redaction_masks_every_span_and_nothing_else(spark):
    texts = ["a token=abcdefgh12 b AKIA" + "B2" * 8 + ".", "token=" + "ab" * 20 + " end", "clean", None, ""]
    found = documents(spark, texts).orderBy("doc_id").select(redacted(F.col("text")).alias("t")).collect()
    assert [r.t for r in found] == ["a [secret] b [secret].", "[secret] end", "clean", None, ""]


def test_whole_keys_and_long_logins_are_masked(spark):
    # made up for the test, as all credentials here
    lines = ["MIIE" + "aB3+" * 15, "/x9Z" * 16, "Qw0="]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    head = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0123ABCD\n\n"
    keys = ["\n".join([begin, *lines, end]), "\\n".join([begin, *lines, end]), "\r\n".join([begin, *lines]), begin + "\n" + head + "\n".join(lines),
            begin + "\n> " + "\n> ".join(lines), " ".join([begin, *lines, end]), "\\n".join([begin, *lines]), begin]
    texts = [f"before {key}\nafter it all" for key in keys]
    texts += ["\n".join(["before", begin, *lines, "between the two", begin, *lines, end, "after it all"]), "\n".join(["before", begin, *lines])[:-30]]
    texts += ["git clone https://oauth2:github_pat_" + "a1B" * 27 + "@host/x", "ftp://" + "u" * 80 + ":pw@host"]
    found = documents(spark, texts).orderBy("doc_id").select(redacted(F.col("text")).alias("t")).collect()
    assert [r.t for r in found] == ["before [secret]\nafter it all"] * len(keys) + [
        "before\n[secret]\nbetween the two\n[secret]\nafter it all", "before\n[secret]", "git clone https[secret]host/x", "ftp[secret]host"]


def test_empty_table(spark):
    assert find_secrets(documents(spark, ["x"]).where("false")).collect() == []
