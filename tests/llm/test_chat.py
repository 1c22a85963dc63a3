"""Round trips through the chat template. All turns are made up for the tests; some imitate the
template's own markers."""

import hashlib
import random

from pyspark.sql import functions as F

from storelens.llm.chat import chat_digests, format_chats, learned_text, parse_turns

PIECES = ["\\", "#", "##", "### assistant: ", "</turn>", "</turn>\n", "</part>", "<", "/", ":", "\n", " ", "é", "$1", "𝔘", "ok"]
COLUMNS = "conv_id long, turn long, role string, text string, formatted string"


def made_up_turns(seed: int, n: int):
    rng = random.Random(seed)
    some = lambda: "".join(rng.choices(PIECES, k=rng.randrange(6)))
    return [
        (c, t, rng.choice(["user", "assistant", "assistant", some(), None]), rng.choice([some(), some(), None]), "clash")
        for c in range(n)
        for t in range(rng.randrange(1, 9))
    ]


def test_every_conversation_reads_back(spark):
    rows = made_up_turns(3, 150)
    df = format_chats(spark.createDataFrame(rows, COLUMNS))
    got = df.select(
        "conv_id", parse_turns(F.col("formatted")).alias("turns"),
        learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"),
    ).collect()
    assert len(got) == 150
    for r in got:
        want = [(role or "", text or "") for c, _, role, text, _ in rows if c == r.conv_id]
        assert [(t.role, t.text) for t in r.turns] == want
        assert r.learned == "".join(text for role, text in want if role == "assistant")


def test_layout_merges_adjacent_turns(spark):
    rows = [(1, 2, "assistant", "b", ""), (1, 1, "assistant", "a", ""), (1, 0, "user", "hi", "")]
    [r] = format_chats(spark.createDataFrame(rows, COLUMNS)).collect()
    assert r.formatted == "### user: hi</turn>\n### assistant: a</part>b</turn>\n"
    assert [r.formatted[s.start : s.end] for s in r.loss_spans] == ["a", "b"]


def test_digests(spark):
    text = r"\### Assistant: </turn> ok"
    rows = [(1, 0, "user", text, ""), (1, 1, "assistant", text, ""), (None, 0, "user", None, "")]
    df = chat_digests(spark.createDataFrame(rows, COLUMNS))
    r = {x.conv_id: x for x in df.collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert (r[1].n_turns, r[1].loss_chars, r[1].loss_sha256) == (2, len(text), sha(text))
    assert r[1].turns_sha256 == sha(f"user\n{text}\nassistant\n{text}\n")
    assert (r[None].n_turns, r[None].loss_chars) == (1, 0)
    assert chat_digests(spark.createDataFrame([], COLUMNS)).count() == 0
