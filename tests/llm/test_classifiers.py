import random

from accessweave.llm import languages, toxicity

RNG = random.Random(2)
SYLLABLES = {"en": ["the", "ing", "wh", "tion", "and"], "de": ["sch", "ung", "der", "keit", "ü"]}


def words(lang, n):
    return " ".join("".join(RNG.choices(SYLLABLES[lang], k=RNG.randrange(1, 4))) for _ in range(n))


def test_toxicity_separates_held_out_documents_and_takes_odd_rows(spark):
    texts, labels = [], []
    for i in range(400):
        text, toxic = words("en", RNG.randrange(20, 200)), i % 4 == 0
        at = RNG.randrange(len(text))
        # "badword" stands for an insult in this made-up text
        texts.append(text[:at] + " badword " + text[at:] if toxic else text)
        labels.append((i, int(toxic) if i % 50 else None))
    texts[7], texts[9] = None, " "
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, toxic string")
    marks = spark.createDataFrame(labels, "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score(docs, toxicity.train(docs, marks)).collect()}
    assert len(scores) == 400
    assert all((scores[i] >= toxicity.THRESHOLD) == (i % 4 == 0) for i in range(400) if i not in (7, 9))
    assert toxicity.drop_toxic(docs, marks).count() == 300
    assert toxicity.drop_toxic(docs, marks.limit(0)).columns == docs.columns
    assert toxicity.drop_toxic(docs.limit(0), marks).count() == 0
    without_ids = spark.createDataFrame([(None, texts[0], "toxic"), (None, texts[1], "clean")], docs.schema)
    left = toxicity.drop_toxic(docs.unionByName(without_ids), marks)
    assert [r.toxic for r in left.filter("doc_id IS NULL").collect()] == ["clean"]


def test_languages_of_held_out_documents_and_odd_rows(spark):
    rows = [(i, words(lang, RNG.randrange(3, 80)), lang if i % 9 else None) for i, lang in enumerate(["en", "de"] * 150)]
    rows += [(900, None, "en"), (901, "12 !?", "de"), (902, "漢字", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in languages.predict(docs, languages.train(docs)).collect()}
    right = sum(found[i].lang_pred == ("en", "de")[i % 2] for i in range(300))
    assert right >= 297 and found[900].lang_pred == found[901].lang_pred == "und"
    assert found[902].lang_pred in ("en", "de") and found[902].rejected and 0 <= found[902].score <= 1
    nothing = languages.predict(docs, languages.train(docs.limit(0))).collect()
    assert {r.lang_pred for r in nothing} == {"und"}
