"""Benchmark passages against a plain search for word windows."""

import hashlib
import re

from pyspark.sql import functions as F

from matchday.llm import decontamination
from matchday.llm.decontamination import contamination_report, drop_contaminated, search_documents

ITEM = "The quick brown fox jumps over the lazy dog while seven wizards mix potions"
ITEMS = [(1, ITEM), (10, "Tiny item"), (2, "tiny ITEM!"), (3, None), (4, " .. "), (5, "Ünïcode wörds"), (1, ITEM), (None, "no id here")]
TEXTS = [
    ITEM, f"Before {ITEM.upper()}, after. Tiny--item", "quick brown fox jumps over the lazy dog while", "tiny items",
    None, "", "x tiny item tiny item", "ünïcode wörds", "ÜNÏCODE WÖRDS", "so no\nid\there.", "clean text",
]


def words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(text):
    found, hit, items = words(text), set(), set()
    for item, body in ITEMS:
        w = words(body)
        for i in range(max(1, len(w) - 9) if w else 0):
            window = w[i : i + 10]
            for at in range(len(found) - len(window) + 1):
                if found[at : at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    items |= {str(item)} if item is not None else set()
    return len(found), len(hit), len(items), hashlib.sha256(",".join(sorted(items)).encode()).hexdigest(), bool(hit)


def test_report_matches_a_plain_search(spark, documents, monkeypatch):
    docs, benchmark = documents(*enumerate(TEXTS)), spark.createDataFrame(ITEMS, "item_id long, text string")
    for block in (decontamination.BLOCK_BYTES, 100):  # one automaton, then several
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
        for row in contamination_report(docs, benchmark).collect():
            assert tuple(row)[1:6] == expected(TEXTS[row.doc_id]), TEXTS[row.doc_id]


def test_passages_point_into_the_text(spark, documents):
    docs = documents((1, "Été. Tiny--item, ok"))
    (row,) = search_documents(docs, spark.createDataFrame(ITEMS, "item_id long, text string")).collect()
    assert {docs.first().text.encode()[p.start : p.end] for p in row.passages} == {b"Tiny--item"}


def test_clean_documents_stay(spark, documents):
    clashing = {"lang": "item_id", "n_chars": "words", "source": "passages"}
    docs = documents(*enumerate(TEXTS)).withColumnsRenamed(clashing).withColumn("_words", F.lit(1))
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [i for i, t in enumerate(TEXTS) if not expected(t)[1]]
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(TEXTS)
    assert drop_contaminated(docs.limit(0), benchmark).count() == 0
