"""Language identification and toxicity on invented languages and insults."""

import random
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from idstitch.llm import language, toxicity
from tests.llm.helpers import ODD_TEXTS, documents

SYLLABLES = {"xa": ["ka", "tu", "ri", "mo"], "xb": ["sch", "ein", "ger", "ung"], "xc": ["ou", "eau", "lle", "vi"]}


def _text(rng, lang, words=40):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


def test_language_of_unseen_texts_and_odd_rows(spark):
    rng = random.Random(1)
    train = [(rng.choice(list(SYLLABLES))) for _ in range(200)]
    model = language.fit_language_model(documents(spark, [_text(rng, x) for x in train], lang=train))
    test = [rng.choice(list(SYLLABLES)) for _ in range(60)]
    df = documents(spark, [_text(rng, x, 5) for x in test] + ODD_TEXTS)
    out = df.select("doc_id", language.language_of(df, model).alias("r")).orderBy("doc_id").collect()
    right = sum(o.r.lang_pred == x for o, x in zip(out, test))
    assert right >= 57
    odd = [o.r for o in out[60:]]
    assert all((r.lang_pred == "und") == (t is None or not any(c.isalpha() for c in t)) for r, t in zip(odd, ODD_TEXTS))
    assert all(0 <= o.r.score <= 1 for o in out)


def test_language_model_without_rows(spark):
    df = documents(spark, ["abc", None], lang=[None, "xa"])
    model = language.fit_language_model(df)
    assert df.select(language.language_of(df, model)["lang_pred"]).collect()[0][0] == "und"


def _kept(spark, texts, langs):
    return [r.doc_id for r in corpus_pipeline.drop_unknown_language(spark, documents(spark, texts, lang=langs), "").collect()]


def test_texts_with_letters_stay_without_known_languages(spark):
    assert _kept(spark, ["one two", "12 !", None, "日本語", "x"], [None] * 5) == [0, 3, 4]


def test_texts_in_unknown_letters_are_left_out(spark):
    rng = random.Random(3)
    langs = [rng.choice(list(SYLLABLES)) for _ in range(100)]
    texts = [_text(rng, x, rng.choice([1, 5, 40])) for x in langs]
    odd = ["Привет мир, как дела", "12 !", f"{_text(rng, 'xa', 9)} мир"]
    assert _kept(spark, texts + odd, langs + [None] * 3) == [*range(100), 102]


def test_documents_stay_by_their_predicted_language(spark, monkeypatch):
    rng = random.Random(6)
    texts = [_text(rng, "xa", 20) for _ in range(20)]
    monkeypatch.setattr(language, "language_of", lambda df, model: F.struct(
        F.when(F.col("text") == texts[3], "und").otherwise("xa").alias("lang_pred")
    ))
    assert _kept(spark, texts, ["xa"] * 20) == [i for i in range(20) if i != 3]


def test_toxicity_of_held_out_texts(spark):
    """Made-up insults: two fixed words, and a stem with changing ends."""
    rng = random.Random(2)

    def row(toxic):
        words = _text(rng, rng.choice(list(SYLLABLES)), rng.randint(5, 200)).split()
        for _ in range(rng.randint(1, 3) if toxic else 0):
            insult = rng.choice(["grobnik", "snarf", "zlatok" + rng.choice(["a", "en", "ling", "ur", "ish", "om"])])
            words.insert(rng.randrange(len(words)), insult)
        return " ".join(words)

    labels = [str(int(rng.random() < 0.2)) for _ in range(900)]
    df = documents(spark, [row(x == "1") for x in labels], toxic=labels)
    model = toxicity.fit_toxicity_model(df.where("doc_id < 600"))
    out = df.where("doc_id >= 600").select("toxic", toxicity.toxicity_of(df, model).alias("s")).collect()
    assert sum((r.s >= 0.5) == (r.toxic == "1") for r in out) >= 0.97 * len(out)
    odd = documents(spark, ODD_TEXTS)
    scores = [r[0] for r in odd.select(toxicity.toxicity_of(odd, model)).collect()]
    assert all(0 <= s < 0.5 for s in scores)


def test_toxicity_with_one_label_or_none(spark):
    df = documents(spark, ["a b", "c d"], toxic=["0", "0"])
    for rows in (df, df.where("false"), df.withColumn("toxic", F.lit(None).cast("int"))):
        model = toxicity.fit_toxicity_model(rows)
        assert model.score("a b") < 0.01


def test_very_long_words_take_little_memory(spark):
    rng = random.Random(4)
    texts = [_text(rng, "xa") for _ in range(60)] + ["é" * 100_000]
    docs = documents(spark, texts, lang=["a"] * 61)
    tracemalloc.start()
    model = language.fit_language_model(docs)
    assert tracemalloc.get_traced_memory()[1] < 100e6
    tracemalloc.stop()
    assert model.table.nbytes < 1e6


def test_signs_for_numbers_are_no_letters():
    model = language.LanguageModel(["a"], {}, np.zeros((0, 1), "f4"))
    assert {model.predict(t) for t in ("½", "² Ⅷ", "٣ 4_5", "", None)} == {("und", 0.0)}
    assert model.predict("x½")[0] == model.predict("五")[0] == "a"
