import random

from storelens.llm.language_id import identify_languages, train_language_model
from tests.llm.rows import documents, table

SYLLABLES = {"en": ["th", "er", "ing", "and"], "fr": ["é", "eau", "qu", "oi"], "de": ["sch", "ung", "ein", "ü"]}


def corpus(seed, n):
    rng = random.Random(seed)
    text = lambda lang: " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(rng.randrange(5, 200)))
    return [(i, text(lang), lang) for i, lang in enumerate(rng.choices(list(SYLLABLES), k=n))]


def test_held_out_accuracy_and_odd_rows(spark):
    model = train_language_model(documents(spark, corpus(1, 400)))
    held = corpus(2, 200)
    # A short beginning in one language doesn't decide a long text.
    held += [(200, "eau qu oi " * 5 + held_english() * 2_000, "en")]
    odd = [(300, None), (301, ""), (302, "12 !?"), (None, "thing"), (303, "and"), (303, "and")]
    docs = documents(spark, held + odd, "score_")
    got = table(identify_languages(docs, model))
    right = sum(got[i]["lang_pred"] == lang for i, _, lang in held)
    assert right >= 0.98 * len(held) and got[200]["lang_pred"] == "en"
    assert all(got[i]["lang_pred"] == "und" and got[i]["score"] == 0 for i in (300, 301, 302))
    assert got[None]["lang_pred"] in SYLLABLES and all(0 <= r["score"] <= 1 for r in got.values())
    assert identify_languages(docs, model).count() == docs.count()


def held_english() -> str:
    return "anding thererer inger "


def test_without_labels(spark):
    docs = documents(spark, [(1, "some text")])
    assert train_language_model(docs) is None
    assert [r.lang_pred for r in identify_languages(docs, None).collect()] == ["und"]
    assert identify_languages(documents(spark, []), None).count() == 0
