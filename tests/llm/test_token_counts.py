"""Token counts against the tokenizers library on made-up texts."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from coverledger.llm import token_counts
from coverledger.llm.tokens import tokenizer_file
from coverledger.llm.words import text_slices

PATH = "byte_bpe_50k.json"
LETTERS = list("abe 'sT19.,- \n\t  ") + list("éßİ中д́ড়٣") + ["<|endoftext|>", "<|endof", " the", "don't", "'ll", "  "]


@pytest.fixture(scope="module")
def plain():
    return Tokenizer.from_file(tokenizer_file(PATH))


def odd_texts(n=2000, seed=1):
    rng = np.random.default_rng(seed)
    made = ["".join(rng.choice(LETTERS, rng.integers(0, 40))) for _ in range(n)]
    return [None, "", " ", "\n\n", "text|>", "a <|endoftext|> b", *made]


def test_proven_strings_are_single_tokens(plain):
    whole = token_counts.whole_tokens(plain)
    assert {" the", "<|endoftext|>", "a"} <= set(whole) and len(whole) > 40_000
    assert all(len(plain.encode(s, add_special_tokens=False).ids) == 1 for s in whole[::50])


@pytest.mark.parametrize("bits", [17, 21])
def test_counts_equal_the_librarys(plain, bits):
    proven = np.unique(token_counts.hash_strings(token_counts.whole_tokens(plain)))
    counter = token_counts.TokenCounter(tokenizer_file(PATH), proven, bits)
    rows, got = odd_texts(), []
    for _, _, data, offsets in text_slices(pa.array(rows), 5000):
        got += counter.count(data, offsets).tolist()
    assert got == [len(plain.encode(t or "", add_special_tokens=False).ids) for t in rows]


@pytest.mark.parametrize("text", ["word, two " * 300, "中文" * 900, "a" + " " * 3000 + "b", " x" * 2000 + " "])
def test_blocks_of_a_long_text_add_up(plain, text):
    data = np.frombuffer(text.encode(), np.uint8)
    ends = token_counts.long_text_blocks(data, 100)
    parts = [data[a:b].tobytes().decode() for a, b in zip([0, *ends], ends)]
    assert "".join(parts) == text
    count = lambda t: len(plain.encode(t, add_special_tokens=False).ids)
    assert sum(map(count, parts)) == count(text)


def test_whole_table(spark, plain):
    rows = [*enumerate([*odd_texts(200, seed=2), "many words " * 120_000]), (3, "again"), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id int, text string").withColumn("n_tokens", F.lit("clash"))
    got = [tuple(r) for r in token_counts.count_tokens(docs, tokenizer_file(PATH), limit=10).collect()]
    sizes = [(i, len((t or "").encode()), len(plain.encode(t or "", add_special_tokens=False).ids)) for i, t in rows]
    assert sorted(got, key=str) == sorted([(*r, r[2] > 10) for r in sizes], key=str)
    assert token_counts.count_tokens(docs.limit(0), tokenizer_file(PATH)).count() == 0


def test_other_kinds_of_tokenizers_are_refused():
    with pytest.raises(ValueError):
        token_counts.load_byte_level(tokenizer_file("word_bpe_49k.json"))
