"""Links between near vectors against all pairs, with dense groups over many shards."""

from __future__ import annotations

import numpy as np

from tessera.llm.near_vectors import near_vectors

VECTOR = "vec_id long, embedding array<double>, label string, n_links string, unit string"


def _pairs(rows: list[tuple], least: float) -> tuple[dict, dict]:
    """Links and smallest reachable id of every row, by comparing all pairs."""
    ids = [r[0] for r in rows]
    units = np.array([r[1] for r in rows])
    units /= np.linalg.norm(units, axis=1)[:, None]
    labels = np.array([r[2] for r in rows])
    near = (units @ units.T >= least) & (labels[:, None] == labels)
    group = np.array(ids)
    while True:
        lower = np.where(near, group, max(ids)).min(1)
        if (lower == group).all():
            return dict(zip(ids, near.sum(1) - 1)), dict(zip(ids, group))
        group = lower


def test_dense_groups_over_several_shards(spark):
    rng = np.random.default_rng(3)
    center = rng.normal(size=16)
    vectors = [*(center + rng.normal(size=(400, 16)) * 0.08), *rng.normal(size=(300, 16))]
    vectors += [vectors[i] * 2 for i in range(395, 405) for _ in range(3)]
    rows = [(i, v.tolist(), "a" if i % 7 else "b", None, "x") for i, v in enumerate(vectors)]
    got = near_vectors(spark.createDataFrame(rows, VECTOR), 0.93, shard_rows=100, part_rows=64).collect()
    links, group = _pairs(rows, 0.93)
    assert len(got) == len(rows)
    assert all(r["n_links"] <= links[r["vec_id"]] for r in got)
    assert sum(r["n_links"] for r in got) >= 0.95 * sum(links.values())
    assert np.mean([r["component_id"] == group[r["vec_id"]] for r in got]) >= 0.99


def test_repeated_rows_and_ids(spark):
    one, other = [1.0, 0.0], [0.0, 1.0]
    rows = [(1, one, "a"), (1, one, "a"), (2, other, "a"), (3, other, "a"), (4, one, "a"), (4, other, "a")]
    got = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string"))
    assert sorted(r["vec_id"] for r in got.collect()) == [1, 1, 2, 3, 4, 4]
    assert {r["vec_id"]: r["component_id"] for r in got.collect()} == {1: 1, 2: 2, 3: 2, 4: 1}
