"""All addresses, numbers and accounts here are made up for the tests."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from storelens.llm.personal_data import find_personal_data, passes_luhn, personal_data_digest, personal_spans
from tests.llm.rows import documents, table

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        return 16 <= len(digits) <= 19 and passes_luhn(digits)
    return kind == "email" or 8 <= len(digits) <= 15


def by_pattern(text):
    return [(k, *m.span()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if valid(k, m[0])]


parts = st.sampled_from([*"a.@+-%_ ()09", "1", "25", "256", "4111111111111111", "4111 1111 1111 1111", "é", "b.c", "@d.e", "+1 (5", "\n", "10.0.0.1"])


@settings(max_examples=3000, deadline=None)
@given(st.lists(parts, max_size=14).map("".join))
def test_base_kinds_match_a_pattern_search(text):
    assert [s for s in personal_spans(text) if s[0] in PATTERNS] == by_pattern(text)


def test_luhn():
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")


def test_further_kinds():
    text = "see ftp://ann:pw1@host/x, IBAN: DE89370400440532013000 or account number 12345678; accounts of 2024"
    kinds = [(k, text[s:e]) for k, s, e in personal_spans(text)]
    assert kinds == [("login", "ann:pw1"), ("account", "DE89370400440532013000"), ("account", "12345678")]


def test_whole_table(spark):
    late = "word " * 60_000 + "ann@mail.example"
    texts = [(1, late), (2, None), (3, ""), (None, "+49 30 1234567"), (4, "𝔘 1.2.3.4"), (4, "𝔘 1.2.3.4")]
    docs = documents(spark, texts, "spans")
    got = table(find_personal_data(docs))
    assert [tuple(s) for s in got[1]["spans"]] == [("email", 300_000, 300_016)]
    assert got[2]["spans"] == got[3]["spans"] == []
    digest = personal_data_digest(docs)
    assert digest.count() == 6
    assert table(digest)[4]["spans"] == "ip:2:9" and table(digest)[None]["n_phone"] == 1
    assert find_personal_data(documents(spark, [])).count() == 0


def test_long_numbers():
    assert personal_spans("0" * 5_000 + ".1.2.3") == [("ip", 0, 5_006)]
    assert personal_spans("9" * 5_000 + ".1.2.3") == []


def test_column_order(spark):
    assert personal_data_digest(documents(spark, [(1, "a")])).columns[:7] == [
        "doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"
    ]
