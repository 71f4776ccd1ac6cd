"""The hash tree against a plain recursive version, and fingerprint groups against all pairs."""

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash

from callscope.llm.fingerprints import close_fingerprints, close_pairs
from callscope.llm.manifest import build_manifest, check_received, fold_proof, row_digest
from tests.llm.odd_rows import documents, nothing


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def brute_tree(leaves):
    """The root of a list of digests, and for each the siblings on its way up."""
    paths, owners = [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(leaves) > 1:
        runs = [range(a, min(a + 8, len(leaves))) for a in range(0, len(leaves), 8)]
        for run in runs:
            for i in run:
                for leaf in owners[i]:
                    paths[leaf].append(("".join(leaves[run[0]:i]), "".join(leaves[i + 1:run[-1] + 1])))
        owners = [[leaf for i in run for leaf in owners[i]] for run in runs]
        leaves = [digest("".join(leaves[i] for i in run)) for run in runs]
    return leaves[0], paths


@pytest.mark.parametrize("levels", [1, 4])
def test_every_proof_matches_a_plain_tree(spark, levels):
    sizes = {None: 3, "": 1, "a": 600, "b": 64, "é": 65, "z": 8} | {f"g{i}": 2 for i in range(9)}
    rows = [(i, group, digest(f"{group} {i}"), "clash") for group, n in sizes.items() for i in range(n)]
    rows += [(None, "a", digest("odd"), "clash"), (5, "a", digest("repeat"), None), (5, "a", digest("repeat"), None)]
    order, want, subroots = sorted(sizes, key=lambda g: (g is not None, (g or "").encode())), [], []
    for group in order:
        leaves = sorted((r for r in rows if r[1] == group), key=lambda r: (r[0] is not None, r[0] or 0, r[2]))
        subroot, paths = brute_tree([r[2] for r in leaves])
        subroots.append(subroot)
        want += [(r[0], r[1], r[2], subroot, path) for r, path in zip(leaves, paths)]
    root, paths = brute_tree(subroots)
    tops = dict(zip(order, paths))
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, "doc_id long, lang string, leaf string, proof string").repartition(4)
    got = build_manifest(table, block_levels=levels).withColumn("folded", fold_proof("leaf", "proof")).collect()
    assert {r.folded for r in got} == {r.root for r in got} == {root}
    assert (sorted(repr((r.doc_id, r.lang, r.leaf, r.subroot, [tuple(level) for level in r.proof])) for r in got)
            == sorted(repr((i, g, leaf, subroot, path + tops[g])) for i, g, leaf, subroot, path in want))


def test_changed_rows_are_found(spark):
    docs, rows = documents(spark)
    table = docs.selectExpr("*", "cast(length(text) AS long) AS n_chars",
                            "CASE WHEN doc_id % 3 = 0 THEN lower(text) ELSE text END AS received_text")
    got = {r.doc_id: r for r in check_received(table).collect()}
    assert {i for i, r in got.items() if not r.verified} == {
        i for i, text, *_ in rows if i % 3 == 0 and text is not None and text != text.lower()}
    first = next(r for r in rows if r[2] is None)
    parts = [None if v is None else str(v) for v in (first[0], first[3], first[2], len(first[1]), first[1])]
    assert got[first[0]].leaf == digest("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in parts))
    empty = nothing(spark).selectExpr("*", "1L AS n_chars", "text AS received_text")
    assert check_received(empty).count() == 0
    assert spark.range(1).select(row_digest("id")).first()[0] == digest("1:0")


def brute_fingerprint(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({i: i + 32 for i in range(65, 91)}))
    parts = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(part.encode(), 42) for part in parts]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_their_groups(spark):
    docs, rows = documents(spark)
    rng = random.Random(2)
    long = [f"w{rng.randrange(900)}" for _ in range(400)]
    more = []
    for i in range(60):
        words = list(long)
        words[rng.randrange(400)] = "changed"
        more.append((1000 + i, " ".join(words)))
    rows = [(i, text) for i, text, *_ in rows] + more
    table = spark.createDataFrame(rows + [(None, ""), (None, "all alone here")], "doc_id long, text string")
    prints = {i: brute_fingerprint(text, 3) for i, text in rows}
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2 and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    found = close_fingerprints(table).collect()
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in found if r.doc_id is not None}
    assert got == {i: (prints[i], group[i]) for i in prints}
    blank = min(i for i, value in prints.items() if value == 0)
    assert sorted(str(r.component_id) for r in found if r.doc_id is None) == sorted([str(blank), "None"])
    assert close_fingerprints(nothing(spark)).count() == 0


def test_close_pairs_match_all_pairs():
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**64, 40, dtype=np.uint64)
    members = np.unique(np.concatenate([centres] + [centres ^ (np.uint64(1) << rng.integers(0, 64, 40).astype(np.uint64))
                                                    for _ in range(12)]))
    group = rng.integers(0, 3, len(members))
    a, b = close_pairs(members, group, 2)
    want = {frozenset((int(x), int(y))) for i, x in enumerate(members) for j, y in enumerate(members[:i])
            if group[i] == group[j] and (int(x) ^ int(y)).bit_count() <= 2}
    assert len(a) == len(want) and {frozenset(p) for p in zip(a.tolist(), b.tolist())} == want
