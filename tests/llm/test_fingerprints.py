"""SimHash groups against all pairs, and the choice of one document of each."""

import random
import re

import xxhash
from pyspark.sql import functions as F

from ordersmith.llm import jobs
from ordersmith.llm.components import connected_components
from ordersmith.llm.fingerprints import near_groups, near_links, one_of_each_group, with_fingerprints


def plain_simhash(text, shingle=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    if not words:
        return 0
    parts = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(codes, radius):
    """{id: smallest id reachable} for {id: code}, by comparing all pairs."""
    ids = sorted(codes)
    label = {i: i for i in ids}
    changed = True
    near = [(a, b) for a in ids for b in ids if a < b and (codes[a] ^ codes[b]).bit_count() <= radius]
    while changed:
        changed = False
        for a, b in near:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_fingerprints(documents):
    texts = [None, "", " \n", "One", "one TWO", "one two three", "Ünï ÜNÏ a b c a b c", "a\u00a0b c d", "word " * 500]
    got = {r["id"]: r["fingerprint"] % 2**64 for r in with_fingerprints(documents(texts), 3).collect()}
    assert got == {i: plain_simhash(t) for i, t in enumerate(texts)}


def test_groups_equal_all_pairs(spark):
    rng = random.Random(1)
    codes = {}
    for i in range(900):
        base = rng.choice(list(codes.values())) if codes and rng.random() < 0.6 else rng.getrandbits(64)
        for _ in range(rng.randrange(5)):
            base ^= 1 << rng.randrange(64)
        codes[i * 7 % 1009] = base
    codes[2000] = 0
    codes[2001] = 0b111
    rows = [(i, c - 2**64 if c >= 2**63 else c) for i, c in codes.items()]
    prints = spark.createDataFrame(rows, "id long, fingerprint long")
    got = {r["id"]: r["component_id"] for r in prints.join(near_groups(prints, 3), "fingerprint").collect()}
    assert got == components(codes, 3)


def test_large_group_is_dealt_out(spark):
    codes = {i: (i * 0x9E37 & 0xFFFF) for i in range(600)}  # all share 48 bits
    rows = [(i, c) for i, c in codes.items()]
    nodes = spark.createDataFrame(rows, "node long, code long")
    links = near_links(nodes, 3, group_limit=50).collect()
    joined = connected_components(spark, spark.createDataFrame(links, "a long, b long"))
    got = dict.fromkeys(codes) | {r["node"]: r["component"] for r in joined.collect()}
    expected = components(codes, 3)
    assert {i: i if c is None else c for i, c in got.items()} == expected


def test_one_document_of_each_group_stays(documents):
    rng = random.Random(3)
    long = " ".join(f"w{rng.randrange(999)}" for _ in range(400))
    rows = [(5, long), (3, long), (9, long + " end"), (1, "something else entirely here"), (None, long), (1, "another text of id one here")]
    rows += [(20, None), (21, "")]
    left = one_of_each_group(documents(rows), 3, 3)
    assert left.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    ids = sorted((r["doc_id"] for r in left.collect()), key=str)
    assert ids == [1, 1, 20, 3, None]


def test_rows_with_equal_ids_are_judged_by_their_texts(documents):
    rng = random.Random(8)
    a, b, c = (" ".join(f"w{rng.randrange(5000)}" for _ in range(100)) for _ in range(3))
    rows = [(1, a), (2, a), (2, b), (3, b), (2, c), (2, c), (4, c)]
    left = one_of_each_group(documents(rows), 3, 3).collect()
    assert sorted((r["doc_id"], r["text"]) for r in left) == sorted([(1, a), (2, b), (2, c)])


def test_tables_of_documents(spark, documents, tmp_path):
    documents(["a b c d", "A b c d", None, "e f g h i"]).withColumn("fingerprint", F.lit("clash")).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in jobs.near_duplicate_groups(spark, str(tmp_path)).collect()}
    assert got[0] == got[1] == (f"{plain_simhash('a b c d'):016x}", 0) and got[2] == ("0" * 16, 2) and got[3][1] == 3


def test_no_documents(documents):
    assert one_of_each_group(documents([]), 3, 3).count() == 0
