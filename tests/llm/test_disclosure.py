"""Personal data against the plain patterns, and how much evidence makes a word disclosing."""

import hashlib
import re

import pytest

from postlens.llm.disclosure import find_personal_data, sanitise, words_among

PATTERNS = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: _is_card([int(c) for c in m if c.isdigit()])),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= sum(c.isdigit() for c in m) <= 15),
]


def _is_card(digits):
    twice = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
    return 14 <= len(digits) <= 19 and sum(twice) % 10 == 0


def _slow_report(text):
    found = [(m.start(), i, m.end()) for i, (_, pattern, valid) in enumerate(PATTERNS) for m in re.finditer(pattern, text or "") if valid(m[0])]
    joined = ",".join(f"{PATTERNS[i][0]}:{start}:{end}" for start, i, end in sorted(found))
    return *(sum(i == k for _, i, _ in found) for k in range(4)), hashlib.sha256(joined.encode()).hexdigest()


def test_personal_data_equals_the_plain_patterns(spark, sf0001):
    texts = [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("text").collect()]
    # Made-up numbers and addresses.
    texts += [None, "", "é a@b.c +1 (323) 555-9830", "1.2.3.4.5.6.7.8 4111-1111 1111 1111", "x@y 999.1.1.1 +123456789012345678"]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[-3:], "doc_id long, text string, n_email string")
    got = find_personal_data(docs).collect()
    assert len(got) == len(rows) + 3
    for r in got:
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone, r.base_sha256) == _slow_report(texts[r.doc_id])
    assert find_personal_data(docs.limit(0)).count() == 0 and sanitise(docs.limit(0)).count() == 0


@pytest.mark.parametrize("size", [900, 100_000])
def test_one_sighting_beside_an_address_discloses_nothing(spark, size):
    # Made-up documents: one word is only in a document with an address, another is in three of them.
    plain = spark.range(3, size).selectExpr("id AS doc_id", "'nothing to send today' AS text")
    texts = [(0, "send the umbrella to ann@example.org from falcon9"), (1, "falcon9 ann@example.org"), (2, "falcon9 ann@example.org today")]
    docs = spark.createDataFrame(texts, "doc_id long, text string").unionByName(plain)
    clean = {r.doc_id: r.text for r in sanitise(docs).where("doc_id < 4").collect()}
    assert clean == {0: "send the umbrella to [email] from falcon#", 1: "falcon# [email]", 2: "falcon# [email] today", 3: "nothing to send today"}


def test_repeated_rows_disclose_and_single_ones_do_not(spark):
    # Made-up documents: the first comes twice, so its address and words are seen twice.
    plain = spark.range(3, 900).selectExpr("id AS doc_id", "'nothing to send today' AS text")
    texts = [(0, "umbrella7 ann@example.org"), (0, "umbrella7 ann@example.org"), (1, "parasol8 bob@example.net"), (2, None), (None, "")]
    docs = spark.createDataFrame(texts, "doc_id long, text string").unionByName(plain)
    clean = sorted((r.doc_id or 0, r.text or "") for r in sanitise(docs).where("coalesce(doc_id, 0) < 3").collect())
    assert clean == [(0, ""), (0, "umbrella# [email]"), (0, "umbrella# [email]"), (1, "parasol8 [email]"), (2, "")]


def test_only_words_that_can_matter_are_counted(spark):
    words = spark.range(5000).selectExpr("id AS _row", "concat('w', id) AS term")
    kept = {r.term for r in words_among(words, words.where("_row < 10").select("term")).collect()}
    assert {f"w{i}" for i in range(10)} <= kept and len(kept) < 100
    assert words_among(words, words.limit(0)).count() == 0


def test_values_of_keys_are_replaced(spark):
    # Made-up keys.
    rows = [(1, 'set token = "0123456789abcdef0123" here'), (2, "password: correct-horse-battery-staple"), (3, "API_KEY=ab12cd34ef56ab12cd34 4")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clean = {r.doc_id: r.text for r in sanitise(docs).collect()}
    assert clean == {1: 'set token = "[secret]" here', 2: rows[1][1], 3: "API_KEY=[secret] 4"}
    assert {r.doc_id: (r.n_secret, r.spans) for r in find_personal_data(docs).collect()}[1] == (1, "secret:13:33")
