import hashlib
import random
import re

from accessweave.llm import infilling as fim

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    digest = sha(f"42:{doc_id}")
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, sha(text), sha(text)
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    form = "spm" if h[3] % 100 < 80 else "psm"
    out = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), form, len(prefix), len(middle), sha(out), sha(text)


def test_documents_match_a_plain_version(spark, tmp_path):
    rng = random.Random(3)
    texts = [None, "", " ", "\n\n a", "one", "one ", "a <P> b", "ends with <", "S>x <", "  é\x0b\U0001f600 \x1f x", "x" * 200_000 + " y"]
    texts += ["".join(rng.choice(["a", "é ", " ", "\t\n", "\U0001f600", "<", "P>", "S>", "word "]) for _ in range(rng.randrange(60))) for _ in range(300)]
    texts += [" ".join(str(rng.random()) for _ in range(40_000))] * 4
    # Columns named like those of the result must not get in the way.
    rows = [(i, t, "x", 1.5) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, form string, frames double").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: tuple(r)[1:] for r in fim.document_infilling(spark, str(tmp_path)).collect()}
    assert found == {i: expected(i, t) for i, t in enumerate(texts)}
    assert {r[1] for r in found.values()} == {"plain", "psm", "spm"}
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/none/documents.parquet")
    assert fim.document_infilling(spark, f"{tmp_path}/none").count() == 0


def test_only_frames_with_a_cut_change():
    data = " ".join(f"word{i}" for i in range(2000)).encode()
    frames, units_to = fim.compress_text(data, 1000)
    assert len(frames) > 10 and units_to[-1] == 2000
    parts = fim.cut(frames, units_to, [700, 701])
    kept = [f for part in parts for f in part if any(f is g for g in frames)]
    assert len(kept) == len(frames) - 1
    assert [len(b"".join(fim.read(part)).split()) for part in parts] == [700, 1, 1299]


def test_text_is_restored_whatever_the_frames():
    data = b"one <two three> four five"
    frames, units_to = fim.compress_text(data, 6)
    for form in fim.ORDERS:
        for cuts in ([0, 0], [1, 3], [2, 5], [5, 5]):
            moved = fim.arrange(dict(zip(("prefix", "middle", "suffix"), fim.cut(frames, units_to, cuts))), form)
            text = b"".join(fim.read(moved))
            for size in (1, 2, 4, 100):  # frame borders may lie inside marks
                again = [fim._frame(text[i : i + size]) for i in range(0, len(text), size)]
                assert b"".join(fim.restore(again, form)) == data
