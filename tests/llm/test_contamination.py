from accessweave.llm import contamination as c
from pyspark.sql import functions as F

ITEM = "A train leaves the station where Anna waits with 12 boxes of 5 kg each, and Anna sells all 12 boxes before the evening."


def test_template_keeps_words(spark):
    df = spark.createDataFrame([("We saw Anna buy 3,5 kg of it. Then  she left, 7 times!",), (None,)], "t string")
    first, empty = [r[0] for r in df.select(c.readings(F.col("t"))).collect()]
    assert first[0] == "we saw <name> buy <number> <unit> of it then  she left <number> times" and empty == [None, None]
    assert first[1] == "<name> saw <name> buy <number> <unit> of it <name>  she left <number> times"


def test_copies_and_rewritten_questions_are_found(spark):
    rewritten = ITEM.replace("Anna", "Boris").replace("12", "40").replace("5", "9")
    muddled = ITEM.replace("Anna sells all 12", "Carla sells all 77")
    texts = ["Before. " + ITEM + " After.", "Some words. " + rewritten, muddled, "Nothing of it here at all.", None, " ", " ".join(ITEM.split()[:12])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, share string")
    items = spark.createDataFrame([(1, ITEM), (2, None), (None, "x"), (3, "An item without any value to fill in, but long enough.")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in c.contaminated(docs, items).collect()}
    assert set(found) == {(0, 1), (1, 1)}
    assert found[1, 1].consistent == 1.0 and found[1, 1].n_slots >= 4
    left = c.drop_contaminated(docs, items)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {2, 3, 4, 5, 6}
    assert c.contaminated(docs.limit(0), items).count() == c.contaminated(docs, items.limit(0)).count() == 0


def test_documents_without_ids_are_judged_too(spark):
    docs = spark.createDataFrame([(None, ITEM), (None, "Nothing of it here at all."), (None, None), (1, ITEM), (2, "Clean.")], "doc_id long, text string")
    items = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    left = c.drop_contaminated(docs, items).collect()
    assert {tuple(r) for r in left} == {(None, "Nothing of it here at all."), (None, None), (2, "Clean.")}


def test_questions_with_other_names_and_attached_units_are_found(spark):
    # The questions are made up for the test.
    names = "Tom has 5 apples and 3 pears. Tom gives 2 apples to Ann. Ann then buys 4 pears. How many pears does Ann have?"
    units = "A truck carries 40kg of sand and 25kg of lime over 120km, then drops 15kg of sand at the gate."
    other_names = names.replace("Tom", "Igor").replace("Ann", "Eve").replace("5", "8")
    other_units = units.replace("40kg", "70kg").replace("25kg", "31lb").replace("120km", "90mi").replace("15kg", "12kg")
    muddled = other_names.replace("Igor gives 2 apples to Eve", "Olga gives 8 apples to Igor")
    docs = spark.createDataFrame(list(enumerate([other_names, other_units, muddled, units.lower(), names])), "doc_id long, text string")
    items = spark.createDataFrame([(1, names), (2, units)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in c.contaminated(docs, items).collect()} == {(0, 1), (1, 2), (3, 2), (4, 1)}


def test_short_items_are_found_inside_documents(spark):
    texts = ["Why is the sky blue? Nobody asked.", "The sky is blue.", "Is it? Paris in France.", "one", ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, "the sky blue"), (2, "Paris in France"), (3, "one"), (4, " "), (5, "Why is the sky blue?")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in c.contaminated(docs, items).collect()} == {(0, 1), (2, 2), (3, 3), (0, 5)}
