"""Round trips of sampled segmentations, their repeatability and their distribution."""

import cProfile
import io
import math
import pstats
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from ordersmith.llm import jobs, sampled_pieces

ODD = [None, "", " ", "   ", "a", " lead", "trail ", "two  gaps   here", "new\nline\ttab\r\n", "▁ underline", "𝒳 emoji 🙂 ü", "\x00\x01", "x" * 3000, "ñ" * 500 + "  end"]


@pytest.fixture(scope="module")
def model():
    with open(jobs.piece_model(), "rb") as file:
        return file.read()


def test_round_trip(documents, model):
    rng = random.Random(10)
    texts = ODD + ["".join(chr(rng.choice([32, 97, 98, 233, 1078, 0x4E2D, 10])) for _ in range(rng.randrange(200))) for _ in range(50)]
    docs = documents(texts).selectExpr("*", "'clash' AS pieces")
    first = sampled_pieces.encode_documents(docs, model)
    again = sampled_pieces.encode_documents(docs.repartition(7), model)
    rows = sampled_pieces.decode_documents(first, model).collect()
    assert {r["doc_id"]: r["decoded"] for r in rows} == {i: t or "" for i, t in enumerate(texts)}
    assert {r["doc_id"]: r["pieces"] for r in rows} == {r["doc_id"]: r["pieces"] for r in again.collect()}
    other = sampled_pieces.encode_documents(docs, model, seed=1)
    assert {r["doc_id"]: r["pieces"] for r in rows} != {r["doc_id"]: r["pieces"] for r in other.collect()}


def segmentations(data, known):
    if not data:
        yield ()
    for n in range(1, len(data) + 1):
        if data[:n] in known:
            for rest in segmentations(data[n:], known):
                yield (known[data[:n]][0], *rest)


def test_samples_follow_the_weights(model):
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    known = {}
    for i in range(processor.get_piece_size()):
        if not (processor.is_byte(i) or processor.is_control(i) or processor.is_unknown(i)):
            known[processor.id_to_piece(i).replace("▁", " ").encode()] = (i, -math.log(2 - processor.get_score(i)))
    weight = {i: w for i, w in known.values()}
    exact = {s: math.exp(sum(weight[i] for i in s)) for s in segmentations(b" there", known)}
    n = 40_000
    keys = np.random.default_rng(0).integers(0, 2**63, n).astype(np.uint64)
    drawn = Counter(tuple(x.tolist()) for x in sampled_pieces.encode(["there"] * n, keys, sampled_pieces.Pieces.from_model(model, 1.0)))
    assert set(drawn) <= set(exact)
    for s, w in exact.items():
        share = w / sum(exact.values())
        assert abs(drawn[s] / n - share) < 5 * math.sqrt(share / n) + 1e-4


def test_no_documents(documents, model):
    assert sampled_pieces.decode_documents(sampled_pieces.encode_documents(documents([]), model), model).count() == 0


def test_texts_encoded_at_once_take_little_memory(model):
    """Many of these run beside each other on a machine. The words are made up, and hardly any is there twice."""
    rng = random.Random(17)
    text = " ".join("".join(rng.choices("etaoinshr", k=9)) for _ in range(sampled_pieces.SLICE_BYTES // 10))
    pieces = sampled_pieces.Pieces.from_model(model, 1.0)
    tracemalloc.start()
    sampled_pieces.encode([text], np.zeros(1, np.uint64), pieces)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 200e6


def test_words_are_encoded_together(model):
    """Work on single words in Python takes longer than everything else. The words are made up."""
    rng = random.Random(18)
    words = ["".join(rng.choices("etaoinshr", k=6)) for _ in range(20_000)]
    pieces = sampled_pieces.Pieces.from_model(model, 1.0)
    profile = cProfile.Profile()
    found = profile.runcall(sampled_pieces.encode, [" ".join(words)], np.zeros(1, np.uint64), pieces)
    assert sampled_pieces.decode(found[0], pieces) == " ".join(words)
    assert pstats.Stats(profile).total_calls < len(words) / 4


def test_vocabulary_without_byte_pieces():
    import sentencepiece

    texts = ["ünï çödé ñandú", "ñañ", "çö ü"]
    written = io.BytesIO()
    sentencepiece.SentencePieceTrainer.train(
        sentence_iterator=iter(texts * 20), model_writer=written, model_type="bpe", vocab_size=22, character_coverage=1.0, minloglevel=2
    )
    pieces = sampled_pieces.Pieces.from_model(written.getvalue(), 1.0)
    found = sampled_pieces.encode(texts, np.arange(3, dtype=np.uint64), pieces)
    assert [sampled_pieces.decode(ids, pieces) for ids in found] == texts
