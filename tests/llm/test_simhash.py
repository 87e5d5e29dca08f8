import random
import re

import xxhash

from nightwatch.llm import simhash
from nightwatch.llm.words import WORD_PATTERN
from tests.llm.corpora import made_up_texts


def fingerprint(text, size):
    words = re.findall(WORD_PATTERN, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k:k + size]) for k in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(marks, distance):
    """Smallest id reachable, over all pairs of {id: fingerprint}."""
    low = {i: i for i in marks}
    changed = True
    while changed:
        changed = False
        for i, a in marks.items():
            best = min(low[j] for j, b in marks.items() if (a ^ b).bit_count() <= distance)
            changed |= best < low[i]
            low[i] = min(low[i], best)
    return low


def test_documents_get_fingerprint_and_group_of_brute_force(spark):
    rows = [(i, t and t.upper()) for i, t in dict(made_up_texts(150)).items() if i is not None]
    rows += [(2000 + i, rows[4][1] + " tail" * i) for i in range(20)]
    marks = {i: fingerprint(t, 3) for i, t in rows}
    low = components(marks, 2)
    got = simhash.near_duplicates(spark.createDataFrame([*rows, (None, "x")], "doc_id long, text string"))
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got.collect() if r.doc_id is not None} \
        == {i: (f"{marks[i]:016x}", low[i]) for i in marks}


def test_crowded_groups_and_all_distances_lose_no_link(spark, monkeypatch):
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(12)]
    marks = {}
    for i in range(500):
        value = rng.choice(centres)
        for _ in range(rng.randint(0, 5)):
            value ^= 1 << rng.randrange(64)
        if value not in marks.values():
            marks[i] = value
    signed = [(i, v - 2**64 if v >> 63 else v) for i, v in marks.items()]
    df = spark.createDataFrame(signed, "id long, fingerprint long")
    for distance, crowded in ((1, 64), (2, 64), (2, 3), (3, 5)):
        monkeypatch.setattr(simhash, "CROWDED", crowded)
        groups = simhash.connected_components(df.select("id"), simhash.near_pairs(df, distance), "id")
        assert dict(map(tuple, groups.collect())) == components(marks, distance)


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
