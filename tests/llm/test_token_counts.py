"""Token counts against the library whose file format they read."""

import os
import random

import pytest
from tokenizers import Tokenizer

from matchday.llm.token_counts import count_tokens


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_counts_match_the_library(documents, path):
    rng = random.Random(8)
    signs = [*"abcdeE'stré  \n\t\r!?#012  \u0085\x1c\x1f​漢字ßéñ😀́½", "the", " ing", "<|endoftext|>", "'ll", "\r\n"]
    texts = ["".join(rng.choices(signs, k=rng.randrange(60))) for _ in range(400)]
    texts += ["", "a" * 30000, "ab" * 20000, " " * 5000, "<|endoftext|>", "x <|endoftext|> y<|endoftext|>", "DON'T don't I'll", "word " * 1024]
    library = Tokenizer.from_file(path)
    want = [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    rows = count_tokens(documents(*enumerate(texts), (10**6, None), (3, texts[3])), path).collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        text, tokens = (texts[r.doc_id], want[r.doc_id]) if r.doc_id < 10**6 else ("", 0)
        assert (r.n_tokens, r.n_bytes, r.over_limit) == (tokens, len(text.encode()), tokens > 1024), repr(text)


def test_empty_table(documents, path):
    assert count_tokens(documents((1, "a")).withColumnRenamed("lang", "n_tokens").limit(0), path).count() == 0


def test_other_kinds_of_tokenizers_are_refused(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents((1, "a")), path)
