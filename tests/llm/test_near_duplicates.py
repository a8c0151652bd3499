"""SimHash groups and near vectors against comparing every pair."""

from __future__ import annotations

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from tickframe.llm import simhash, vectors
from tickframe.llm.components import connected_components, smallest_linked


def test_components_of_a_chain_a_star_and_a_ring(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 60)] + [(205, 201), (201, 203), (203, 205), (7, 7)]
    random = np.random.default_rng(1).permutation(len(edges))
    table = spark.createDataFrame([edges[i] for i in random] + [(None, 3)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(table).collect()}
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 160), 100), **dict.fromkeys((201, 203, 205), 201)}
    assert connected_components(table.limit(0)).count() == 0


@settings(max_examples=30, deadline=None)
@given(st.integers(0, 2 ** 32), st.integers(0, 4))
def test_tree_finds_all_close_fingerprints(seed, bits):
    rng = np.random.default_rng(seed)
    prints = rng.integers(1 << 64, size=60, dtype=np.uint64)
    near = prints[rng.integers(60, size=3000)]
    for _ in range(3):  # clusters of changed bits
        near = near ^ (np.uint64(1) << rng.integers(64, size=3000, dtype=np.uint64))
    prints = np.unique(np.concatenate([prints, near]))
    far = np.bitwise_count(prints[:, None] ^ prints)
    i, j = np.nonzero(np.triu(far <= bits, 1))
    a, b = simhash.close_pairs(prints, bits)
    assert set(zip(a.tolist(), b.tolist(), strict=True)) == set(zip(i.tolist(), j.tolist(), strict=True))
    tree, met = simhash.grow(prints[::7], bits, 64), set()
    for _, members in simhash.shards(tree, prints, bits):
        x, y = simhash.close_pairs(prints[members], bits)
        met |= set(zip(members[x].tolist(), members[y].tolist(), strict=True))
    assert {tuple(sorted(p)) for p in met} == set(zip(i.tolist(), j.tolist(), strict=True))


def test_groups_of_odd_documents(spark, odd_documents):
    rows = [tuple(r) for r in simhash.near_duplicate_groups(odd_documents, shard_rows=2).collect()]
    assert len(rows) == odd_documents.count()
    groups = {i: c for i, _, c in rows if i is not None}
    assert groups[1] == groups[2] == 1 and groups[3] == groups[4] == groups[5] == 3
    assert {f for i, f, _ in rows if i in (3, 4, 5)} == {"0" * 16}
    assert sorted(c for i, _, c in rows if i is None) == [1, 3]
    assert simhash.near_duplicate_groups(odd_documents.limit(0)).count() == 0


def test_near_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((40, 24))
    rows = [(i, (centres[i % 40] + rng.standard_normal(24) * rng.choice([.05, .1, .2])).tolist(), i % 3 if i % 50 else None) for i in range(600)]
    rows += [(1000 + i, rows[7][1], rows[7][2]) for i in range(30)] + [rows[8]] * 2
    rows += [(2000, None, 1), (2001, [0.0] * 24, 1), (2002, [float("nan")] * 24, 1), (2003, [None] + [1.0] * 23, 1), (2004, [], 1),
             (2005, [1e200] * 24, 1), (2006, [1.0, 2.0], 1), (2007, [2.0, 4.0], 1), (2008, rows[7][1], None)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, component string")
    got = vectors.near_vectors(table, block_rows=16).toPandas().sort_values("vec_id", ignore_index=True)
    rows.sort(key=lambda r: r[0])
    a, b = [], []
    for i, (_, x, k) in enumerate(rows):
        for j, (_, y, m) in enumerate(rows):
            if i != j and k is not None and k == m and x and y and len(x) == len(y) and None not in x + y:
                with np.errstate(all="ignore"):
                    if np.dot(x, y) / np.linalg.norm(x) / np.linalg.norm(y) >= .98:
                        a.append(i)
                        b.append(j)
    links = np.bincount(a, minlength=len(rows))
    ids = np.array([r[0] for r in rows])
    component = ids[smallest_linked(len(rows), np.array(a), np.array(b))]
    assert links.sum() > 1000
    assert (np.abs(got["n_links"] - links) > 0).mean() < .02  # hashing may miss a few
    assert (got["component_id"] != component).mean() < .02
    assert (got["kept"] == (got["vec_id"] == got["component_id"])).all()
    assert vectors.near_vectors(table.limit(0)).count() == 0


def test_tables_grow_with_rows():
    sizes = pd.DataFrame([vectors.table_sizes(n, .98, .01) for n in (1, 10 ** 3, 10 ** 6, 10 ** 9)])
    assert sizes.diff().dropna().ge(0).all().all()
