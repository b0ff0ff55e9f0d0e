"""Near-duplicate groups against fingerprints and links computed one by one."""

import random

import xxhash
from flowsieve.llm.components import connected_components
from flowsieve.llm.near_duplicates import near_duplicate_groups, near_fingerprints, variant_masks
from flowsieve.session import new_run_dir


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    h = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def components(nodes, linked):
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_any_two_words_within_the_radius_share_a_variant():
    rng = random.Random(1)
    for bits, radius in ((64, 3), (64, 2), (32, 1), (16, 4), (16, 5)):
        even, odd, _ = variant_masks(bits, radius)
        for _ in range(300):
            a = rng.getrandbits(bits)
            b = a
            for p in rng.sample(range(bits), rng.randrange(radius + 1)):
                b ^= 1 << p
            ball = lambda x: {x ^ m for m in (odd if x.bit_count() % 2 else even)}
            assert ball(a) & ball(b)


def test_links_close_fingerprints_only(spark):
    rng = random.Random(2)
    prints = []
    for _ in range(40):
        x = rng.getrandbits(64)
        for _ in range(8):
            prints.append(x)
            for p in rng.sample(range(64), rng.randrange(1, 6)):
                x ^= 1 << p
    prints = sorted({p - (1 << 63) for p in prints})
    distance = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count()
    links = [(a, b) for i, a in enumerate(prints) for b in prints[:i] if distance(a, b) <= 3]
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    folder = new_run_dir(spark, "test")
    edges = near_fingerprints(table, 3, folder)
    assert all(distance(r.u, r.v) <= 3 for r in edges.collect())
    got = {r.node: r.component for r in connected_components(edges, f"{folder}/c").collect()}
    want = components(prints, links)
    assert len(links) > 50 and {p: got.get(p, p) for p in prints} == want


def test_long_chain_and_star(spark):
    edges = [(i, i + 1) for i in range(100)] + [(1000, i) for i in range(1001, 1300)] + [(7, 7), (2000, 1999)]
    out = connected_components(spark.createDataFrame(edges, "u long, v long"), new_run_dir(spark, "test"))
    rows = [tuple(r) for r in out.collect()]
    assert len(rows) == len({n for n, _ in rows}) == 101 + 300 + 2
    assert {c for _, c in rows} == {0, 1000, 1999}


def test_groups_match_brute_force(spark):
    rng = random.Random(3)
    docs = []
    for _ in range(25):
        words = [rng.choice("alpha beta Gamma délta eps\tzeta eta theta".split()) + str(rng.randrange(50)) for _ in range(rng.randrange(1, 200))]
        docs.append(" ".join(words))
        docs.append(" ".join(words) + " end")
        docs.append("  ".join(words).upper() if rng.random() < 0.5 else " ".join(words[:-1]))
    docs += [None, "", " \n", "one", "ONE", "long " * 30000]
    ids = rng.sample(range(1000), len(docs))
    prints = {i: fingerprint(t.lower() if t and t.isascii() else t) for i, t in zip(ids, docs)}
    links = [(a, b) for a in ids for b in ids if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    want = components(ids, links)
    rows = spark.createDataFrame([(i, t, 0) for i, t in zip(ids, docs)], "doc_id long, text string, fingerprint int")
    got = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in near_duplicate_groups(rows).collect()}
    assert got == {i: (prints[i], want[i]) for i in ids}
    assert near_duplicate_groups(rows.limit(0)).count() == 0
