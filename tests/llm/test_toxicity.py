"""Restored spellings and held-out accuracy. All texts are made up, insults and disguises included."""

import random

import pytest

from matchday.llm.toxicity import Vocabulary, labelled_sample, score_toxicity, trigram_counts

PLAIN = "the weather over the quiet harbour was mild and people walked along the stone pier to watch boats return".split()
INSULTS = ["worthless", "stupid", "loser"]


def make_texts(n, seed):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        words = rng.choices(PLAIN, k=30)
        if i % 4 == 0:
            words[rng.randrange(30)] = rng.choice(INSULTS)
        out.append((i, " ".join(words), int(i % 4 == 0)))
    return out


@pytest.fixture(scope="module")
def rows():
    return make_texts(600, 1)


def test_disguised_words_are_restored(documents, rows):
    vocabulary = Vocabulary(trigram_counts(documents(*[r[:2] for r in rows])))
    for written in ("w0rthl3ss", "s t u p i d", "l00000ser!", "stuuuuupid", "$tupid", "s.t.u.p.i.d", "st*pid,", "w-o-r-t-h-l-e-s-s"):
        found = vocabulary.words(f"the {written} boats")
        assert found & set(INSULTS), (written, found)
    assert vocabulary.words("The weather, over (boats).") == {"the", "weather", "over", "boats"}
    assert vocabulary.words(None) == vocabulary.words(" 12 -- ") - {""} == set()


def test_held_out_documents_are_told_apart(spark, documents, rows):
    odd = [(9000, None), (9001, ""), (9002, "You are w0rthl3ss"), (9003, "l o s e r"), (9004, "x" * 50000), (9002, "You are w0rthl3ss")]
    docs = documents(*[r[:2] for r in rows], *odd).withColumnRenamed("lang", "score")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows[:400]] + [(9001, None)], "doc_id long, toxic int")
    scored = score_toxicity(docs, labels).collect()
    assert len(scored) == len(rows) + len(odd)
    got = {r.doc_id: r.predicted for r in scored}
    assert all(got[r[0]] == r[2] for r in rows[400:])
    assert [got[k] for k in (9000, 9001, 9002, 9003, 9004)] == [0, 0, 1, 1, 0]
    assert {r.score for r in score_toxicity(docs, labels.limit(0)).collect()} == {0.0}
    assert score_toxicity(docs.limit(0), labels).count() == 0


def test_only_near_copies_leave_the_sample(spark, documents, rows):
    long = [f"word{i}" for i in range(300)]
    copies = [(1000 + i, " ".join([*long[: 40 * i], "changed", *long[40 * i :]])) for i in range(6)]
    odd = [(2000, rows[0][1]), (2001, None), (2002, ""), (2003, rows[1][1])]
    labels = [(r[0], r[2]) for r in rows] + [(i, 1) for i, _ in copies] + [(2000, 1), (2001, 0), (2002, 0), (2003, 1)]
    docs = documents(*[r[:2] for r in rows], *copies, *odd, copies[0])
    kept = labelled_sample(docs, spark.createDataFrame(labels, "doc_id long, toxic int")).collect()
    want = [(r[1], r[2]) for r in rows] + [(copies[0][1], 1), ("", 0), (rows[1][1], 1)]
    assert sorted((r.text or "", r.toxic) for r in kept) == sorted(want)
