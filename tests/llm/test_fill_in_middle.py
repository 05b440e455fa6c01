import hashlib

from clickforge.llm.fill_in_middle import rearranged, restored


def expected(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[8 * i:8 * i + 8], 16) for i in range(4))
    a, b = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return len(text), "plain", None, None, text
    if h4 % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return len(text), "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_outputs_and_way_back(spark, texts):
    odd = ["a <P> marker", "almost <P", "S> at the border <", "M>", "é", "𝄞ab日", "<", "x" * 70_000, None, ""]
    more = spark.createDataFrame([(i, odd[i % len(odd)]) for i in range(400)] + [(None, "no id"), (3, "again")], "doc_id long, text string")
    docs = texts.select("doc_id", "text").union(more)
    rows = restored(rearranged(docs)).collect()
    want = sorted(repr((r.doc_id, *expected(r.doc_id, r.text), r.text or "")) for r in docs.collect())
    assert sorted(repr((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output, r.restored)) for r in rows) == want
    assert {r.form for r in rows} == {"plain", "psm", "spm"}


def test_no_documents_and_extra_columns(spark, texts):
    assert restored(rearranged(texts.where("false"))).count() == 0
    assert rearranged(texts.withColumn("output", texts.text).withColumn("h0", texts.text)).count() == texts.count()
