"""Personal data in text: e-mail and network addresses, card, phone and account numbers.

One pass of an Aho-Corasick automaton finds anchors: at-signs, plus signs, digits, URL schemes and
words that announce an identifier. A small parser for each kind then reads outwards from the anchor
to the boundaries of the value and checks it. Text without anchors costs nothing more.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pyarrow as pa

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which they are reported. Logins are the user part of a URL.
KINDS = ("email", "ip", "card", "phone", "login", "account")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOGIN = re.compile(r"://([^\s/@:]+:[^\s/@]+)@")
ACCOUNT = re.compile(r"(?:(?: number| no\.?| id)?[ :=#]{1,3})([A-Za-z]{0,4}[0-9][A-Za-z0-9]{5,31})\b", re.I)
#: Words before an account or identity number.
CUES = ("account", "iban", "passport", "ssn", "konto", "compte", "cuenta")
DIGITS = "0123456789"


@cache
def anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for sign in ("@", "+", "://", *DIGITS):
        found.add_word(sign, sign[0] if sign not in DIGITS else "0")
    for cue in CUES:
        for spelling in (cue, cue.title(), cue.upper()):
            found.add_word(spelling, "cue")
    found.make_automaton()
    return found


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def email_at(text: str, at: int, after: int) -> tuple[int, int] | None:
    """The address around the at-sign at ``at``, beginning at ``after`` or later."""
    start = at
    while start > after and text[start - 1] in LOCAL_PART:
        start -= 1
    domain = DOMAIN.match(text, at) if start < at else None
    return (start, domain.end()) if domain else None


def personal_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every value, by kind as in ``KINDS``, then by start. Values of one
    kind don't overlap; what looks like a value and fails its check is passed over whole."""
    spans: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    done = dict.fromkeys(KINDS, 0)
    for end, anchor in anchors().iter(text):
        if anchor == "0":
            starts_run = not end or text[end - 1] not in DIGITS
            if starts_run and end >= done["ip"] and (ip := IP.match(text, end)):
                done["ip"] = ip.end()
                parts = [part.lstrip("0") for part in ip.groups()]
                if all(len(part) < 3 or (len(part) == 3 and part <= "255") for part in parts):
                    spans["ip"].append(ip.span())
            if end >= done["card"] and (card := CARD.match(text, end)):
                done["card"] = card.end()
                digits = card[0].replace(" ", "").replace("-", "")
                if 16 <= len(digits) <= 19 and passes_luhn(digits):
                    spans["card"].append(card.span())
        elif anchor == "@":
            if email := email_at(text, end, done["email"]):
                done["email"] = email[1]
                spans["email"].append(email)
        elif anchor == "+":
            if end >= done["phone"] and (phone := PHONE.match(text, end)):
                done["phone"] = phone.end()
                if 8 <= sum(c in DIGITS for c in phone[0]) <= 15:
                    spans["phone"].append(phone.span())
        elif anchor == ":":
            if login := LOGIN.match(text, end - 2):
                spans["login"].append(login.span(1))
        elif end >= done["account"] and (account := ACCOUNT.match(text, end + 1)):
            done["account"] = account.end()
            spans["account"].append(account.span(1))
    return [(kind, *span) for kind in KINDS for span in spans[kind]]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (array of ``kind``, ``start``, ``end`` in code points, end
    exclusive) for every row of ``docs`` (``doc_id``, ``text``). Null and empty texts have no
    spans; other columns are ignored."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [
                [{"kind": k, "start": s, "end": e} for k, s, e in personal_spans(text.as_py())]
                for text in batch.column(1)
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(spans, found)], ["doc_id", "spans"]
            )

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(search, f"doc_id {kind}, spans array<struct<kind:string,start:int,end:int>>")


def personal_data_digest(docs: DataFrame) -> DataFrame:
    """Per document the number of e-mail, network, card and phone values, a hash of their spans, all
    spans as ``kind:start:end``, comma-joined, and the number of logins and accounts."""
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    counted = lambda kind: F.size(of(kind)).cast("long").alias(f"n_{kind}")
    return find_personal_data(docs).select(
        "doc_id",
        *[counted(k) for k in KINDS[:4]],
        F.sha2(listed(of(*KINDS[:4])), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        *[counted(k) for k in KINDS[4:]],
    )
