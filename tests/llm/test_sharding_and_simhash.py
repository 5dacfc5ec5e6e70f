import random
import zlib
from collections import Counter

from pyspark.sql import functions as F

from groundtime.llm.sharding import assign_shards, schedule
from groundtime.llm.simhash import close_fingerprints, likeness, with_fingerprint


def test_largest_first_to_the_least_loaded():
    assert schedule([(1, 7), (2, 5), (3, 5), (4, 4), (5, 3)], 2) == {1: 0, 2: 1, 3: 1, 4: 0, 5: 1}
    assert schedule([], 3) == {}


def test_shards_are_even_whole_and_numbered(spark):
    rng = random.Random(2)
    texts = [None, "", "ä" * 50, *("x" * rng.randint(1, 3000) + str(i) for i in range(800))]
    rows = [(i, texts[i % len(texts)] if i % 3 else rng.choice(texts)) for i in range(2000)] + [(None, "a"), (5, "b"), (5, "b")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").withColumn("size", F.lit("other"))
    for bundles in (200, 16_384):
        out = assign_shards(frame, 7, bundles).collect()
        size = lambda t: len((t or "").encode()) + 8
        want = Counter((i, size(t), zlib.crc32((t or "").encode())) for i, t in rows)
        assert Counter((r.doc_id, r["size"], r.text_crc32) for r in out) == want
        assert len({(r.text_crc32, r["size"], r.shard) for r in out}) == len({(r.text_crc32, r["size"]) for r in out})
        loads = Counter()
        for shard in range(7):
            mine = [r for r in out if r.shard == shard]
            loads[shard] = sum(r["size"] for r in mine)
            assert sorted(r.slot for r in mine) == list(range(len(mine)))
        assert max(loads.values()) - min(loads.values()) < 0.03 * max(loads.values())
    assert assign_shards(frame.limit(0), 3).collect() == []


def test_fingerprints_follow_the_text(spark):
    rng = random.Random(6)
    a, b = ([f"w{rng.randrange(999)}" for _ in range(400)] for _ in range(2))
    rows = [(1, " ".join(a)), (2, " ".join(a).upper()), (3, " ".join(a[:200] + b[:200])), (4, " ".join(b)), (5, None), (6, "one"), (7, "")]
    frame = with_fingerprint(spark.createDataFrame(rows, "doc_id long, text string"))
    prints = {r.doc_id: r.fingerprint for r in frame.collect()}
    assert prints[1] == prints[2]
    assert prints[5] == prints[7] == "0" * 32 != prints[6]
    first = F.lit(prints[1])
    near = {r.doc_id: r.near for r in frame.select("doc_id", likeness(first, F.col("fingerprint")).alias("near")).collect()}
    assert near[2] == 1
    assert 0.3 < near[3] < 0.7
    assert near[4] < 0.3


def test_close_fingerprints_match_brute_force(spark):
    rng = random.Random(9)
    values = [rng.getrandbits(128) for _ in range(40)]
    for value in values[:30]:
        for _ in range(3):
            values.append(value ^ sum(1 << rng.randrange(128) for _ in range(rng.randint(0, 5))) & (1 << 128) - 1)
    texts = sorted({f"{v:032x}" for v in values})
    frame = spark.createDataFrame([(t,) for t in [*texts, texts[0], None]], "fingerprint string")
    for radius in (0, 3, 6):
        want = {(a, b, d) for a in texts for b in texts if a < b and (d := (int(a, 16) ^ int(b, 16)).bit_count()) <= radius}
        assert {tuple(r) for r in close_fingerprints(frame, radius).collect()} == want
