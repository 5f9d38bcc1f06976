"""Ids equal those of the reference tokenizer, however a text is divided, and decode to the very bytes.

All texts are made up for the test.
"""

import base64
import os
import random

import pytest
import tiktoken

from ordersmith.llm import byte_pairs, jobs

ODD = [
    None, "", " ", "   ", "\n\n  x", "it's  we'll\t\n they're'", "'", "''re 're", "1234 ١٢٣ ½", "naïve Ünïcode 中文 текст",
    "a\n b \n c \t\td \u00a0 e\n\n f ", " x", "x ", "a \n", "emoji 🙂🙂👩‍👩‍👧", "\x00\x1c\x85  a", "՘a꟎bc \U00011de0 1", "a" * 5000, " " * 3000 + "end", "ab" * 40 + "\n" * 99 + "z", "<|endoftext|>",
]


@pytest.fixture(scope="module")
def ranks():
    with open(jobs.byte_ranks(), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def expected(ranks):
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    encoding = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=table, special_tokens={})
    return lambda text: encoding.encode_ordinary(text or "")


def made_up(rng, words):
    kinds = ["the", "don't", "über", "x1y", "  ", "\n", "!!", "中文字", "2024", "we'LL", " \t", "…"]
    return "".join(rng.choice(kinds) + rng.choice([" ", "", " "]) for _ in range(words))


# Chunks of 64 characters with an overlap of 16 divide nearly every text; some overlaps hold no common cut.
@pytest.mark.parametrize(("chunk", "overlap"), [(byte_pairs.CHUNK_CHARS, byte_pairs.OVERLAP_CHARS), (64, 16)])
def test_same_ids_as_the_tokenizer(documents, ranks, expected, chunk, overlap):
    rng = random.Random(13)
    texts = ODD + [made_up(rng, rng.randrange(120)) for _ in range(120)]
    texts += [texts[-1], texts[-1]]
    docs = documents(texts).selectExpr("*", "'clash' AS tokens", "1 AS begin", "'x' AS text_key")
    encoded = byte_pairs.encode_documents(docs, ranks, chunk_chars=chunk, overlap=overlap)
    rows = {r["doc_id"]: r for r in byte_pairs.decode_documents(encoded, ranks).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        assert rows[i]["tokens"] == expected(text), (i, text)
        assert rows[i]["decoded"] == (text or "").encode()
        assert rows[i]["begin"] == 1


def test_chunks_meet(spark, ranks):
    """Ordinary prose is divided at nearly every chunk's border."""
    rng = random.Random(14)
    text = made_up(rng, 20_000)
    texts = spark.createDataFrame([("k", text)], "text_key string, text string")
    found = byte_pairs._meeting_cuts(texts, ranks, byte_pairs.PATTERN, 1000, 100).collect()
    assert len(found[0]["cuts"]) == -(-len(text) // 1000) - 1


def test_no_documents(documents, ranks):
    assert byte_pairs.decode_documents(byte_pairs.encode_documents(documents([]), ranks), ranks).count() == 0


def test_digests_of_a_folder(spark, documents, tmp_path):
    documents([(5, "some text"), (None, None)]).write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r["doc_id"]: r for r in jobs.byte_pair_round_trip(spark, str(tmp_path)).collect()}
    assert rows[5]["n_tokens"] == 2 and rows[None]["n_tokens"] == 0
    assert rows[None]["ids_sha256"] == rows[None]["decoded_sha256"]  # both of nothing
