"""The divergence audit against reference SQL over the same rows."""

import random

import duckdb

from matchday.llm import source_divergence as audit
from tests.conftest import assert_same_rows


def compare(spark, docs, tmp_path):
    docs.write.parquet(path := str(tmp_path / "documents"))
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{path}/*.parquet')")
    assert_same_rows(audit.source_divergence(spark.read.parquet(path)), con, audit.SOURCE_DIVERGENCE_SQL)


def made(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, term string")


def test_made_documents(spark, tmp_path):
    """Made-up words: shared beginnings, long terms, signs, and documents of odd languages and sources."""
    rng = random.Random(12)
    stems = ["a", "ab", "ünï", "schiff", "schifffahrt", "schifffahrtsgesellschaft", "漢字", "x" * 70, "x" * 70 + "y"]
    words = stems + [stem + end for stem in stems for end in ("s", "en", "Über", "zz")]
    rows = [
        (i, "".join(rng.choice(words) + rng.choice([" ", ", ", "7", "\n", "_"]) for _ in range(rng.randrange(30))),
         rng.choice(["de", "en", "en", None]), rng.choice(["a", "b", "c", "é", None]), "unused")
        for i in range(150)
    ]
    odd = [(1000, None, "en", "silent", None), (1001, "", "xx", "a", None), (1002, " 1 ", "xx", "b", None), rows[3], rows[3]]
    compare(spark, made(spark, rows + odd), tmp_path)


def test_small_flushes_change_nothing(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(audit, "HELD_TERMS", 5)
    compare(spark, made(spark, [(i, f"one two{i % 3} three " * i, "en", f"s{i % 4}", None) for i in range(40)]), tmp_path)


def test_stored_documents(spark, small_dir, tmp_path):
    compare(spark, spark.read.parquet(f"{small_dir}/documents.parquet"), tmp_path)


def test_empty_table(spark):
    assert audit.source_divergence(made(spark, [])).count() == 0


def test_shares_of_very_large_counts(spark):
    rows = spark.createDataFrame([(10**12, 3 * 10**12, 7), (8, 20, 3)], "n long, size long, terms long")
    got = [r[0] for r in rows.select(audit.shares("n", "size", "terms")).collect()]
    assert got == [1 + 10**9 * (n + 1) // (size + terms) for n, size, terms in rows.collect()]
