"""Repetition counts against a plain count of word windows."""

import random
import re
from collections import Counter

from matchday.llm.repetition import keep_unrepetitive, repetition_report


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    longest = max(
        (n for n in range(1, len(words)) if max(Counter(tuple(words[i : i + n]) for i in range(len(words) - n + 1)).values()) > 1),
        default=0,
    )
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), longest)


def test_counts_match_a_plain_count(documents):
    rng = random.Random(3)
    texts = [" ".join(rng.choices("ab é# cd\n ef", k=rng.randrange(0, 80))) for _ in range(60)]
    texts += [None, "", " \t\n", "one", "word " * 200, "a b c\na b c\n\n a b c\r\na b c", "x\x0by z ", "same same"]
    docs = documents(*enumerate(texts), (7, texts[7]))
    for row in repetition_report(docs).collect():
        got = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.longest_repeat)
        assert got == expected(texts[row.doc_id]), texts[row.doc_id]
        assert row.base_failed == (row.n_words < 50 or 100 * row.n_repeat_words > 50 * row.n_words)
        assert not (row.kept and row.base_failed)


def test_clean_texts_stay_and_repetitive_ones_go(documents):
    clean = " ".join(f"w{i}" for i in range(400))
    passage = " ".join(f"p{i}" for i in range(120))
    docs = documents((1, clean), (2, f"{clean} {passage} x {passage}"), (3, "buy now " * 90), (4, None), (5, clean))
    docs = docs.withColumnRenamed("lang", "kept")
    kept = keep_unrepetitive(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 5]
    assert keep_unrepetitive(docs.limit(0)).count() == 0
