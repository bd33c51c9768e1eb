"""Removed bytes against a search for every 50-byte string."""

import random

import pyarrow as pa
import pyarrow.compute as pc

from matchday.llm.repeated_passages import LENGTH, STEPS, compared, remove_repeated_passages, resumed


def expected(texts):
    seen, out = set(), {}
    for key in sorted(texts):
        data = (texts[key] or "").encode()
        own = [data[i : i + LENGTH] for i in range(len(data) - LENGTH + 1)]
        gone = {i + k for i, s in enumerate(own) if s in seen for k in range(LENGTH)}
        out[key] = (bytes(b for i, b in enumerate(data) if i not in gone), len(gone), sum(i - 1 not in gone for i in gone))
        seen |= set(own)
    return out


def test_removed_bytes_match_a_plain_search(documents):
    rng = random.Random(9)
    passages = ["".join(rng.choices("abcdé \n", k=n)) for n in (30, 45, 49, 50, 51, 60, 90, 200, 400)]
    texts = {}
    for i in range(80):
        parts = [rng.choice(passages) if rng.random() < 0.5 else "".join(rng.choices("abcdef", k=rng.randrange(40))) for _ in range(6)]
        cut = rng.randrange(30)
        texts[i * 7 - 20] = "".join(parts)[cut:]
    texts |= {900: texts[1], 901: None, 902: "", 903: "a" * 300, 904: "a" * 49, 905: "b" + "a" * 51, 906: texts[1][:-1], 907: "ab" * 99}
    rows = remove_repeated_passages(documents(*texts.items(), (None, texts[1]))).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in rows if r.doc_id is not None} == expected(texts)
    assert [r.n_removed for r in rows if r.doc_id is None] == [0] and len(rows) == len(texts) + 1


def test_repeated_rows_and_empty_tables(documents):
    text = "".join(map(str, range(90)))
    docs = documents((1, text), (1, text), (2, text)).withColumnRenamed("lang", "spans")
    assert sorted((r.doc_id, r.n_removed) for r in remove_repeated_passages(docs).collect()) == [(1, 0), (1, 0), (2, len(text))]
    assert remove_repeated_passages(docs.limit(0)).count() == 0
    alone = documents((1, text), (2, text[::-1]))
    assert sorted((r.doc_id, bytes(r.kept).decode()) for r in remove_repeated_passages(alone).collect()) == [(1, text), (2, text[::-1])]


def names_sent(chunks, ranges):
    """How many names all chunks send in each step."""
    answers = pa.schema({"chunk": pa.int64(), "step": pa.int32(), "range": pa.int64(), "found": pa.binary()}).empty_table()
    sent = []
    for step, with_owners in enumerate(STEPS):
        asked = []
        for chunk, texts in enumerate(chunks):
            own = answers.filter(pc.equal(answers["chunk"], chunk))
            asked.append(resumed(texts, own, step, ranges)[1].packed(chunk, ranges))
        asked = pa.concat_tables(asked)
        asked = asked.append_column("step", pa.array([step] * len(asked), pa.int32()))
        sent.append(sum(map(len, asked["names"].to_pylist())) // (24 if with_owners else 8))
        for at in set(asked["range"].to_pylist()):
            found = compared(asked.filter(pc.equal(asked["range"], at)))
            answers = pa.concat_tables([answers, found.cast(answers.schema)])
    return sent


def test_only_names_that_repeat_are_sent_again():
    rng = random.Random(5)

    def chunks(count, shared):
        texts = [["".join(rng.choices("abcdefgh ", k=2000)) + shared for _ in range(5)] for _ in range(count)]
        return [pa.table({"doc_id": range(i * 5, i * 5 + 5), "text": own}) for i, own in enumerate(texts)]

    first, *later = names_sent(chunks(12, ""), 7)
    assert 0 < first < 12 * 5 * 2000 / 10 and later == [0, 0, 0]
    passage = "".join(rng.choices("abcdefgh ", k=400))
    few, many = names_sent(chunks(4, passage), 3), names_sent(chunks(16, passage), 9)
    assert all(0 < b <= 5 * a for a, b in zip(few[:2], many[:2], strict=True))
    # A passage that every document holds is sent once by each chunk, not once by each document.
    assert many[1] < 16 * 2 * 400 / 10 + 16 * 5 * 4
