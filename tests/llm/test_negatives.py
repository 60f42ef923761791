"""Hard negatives against a plain search through all rows, on vectors made up for the tests."""

import numpy as np
import pytest

from civitas.llm import negatives


def plain_negatives(rows, every, positives=5, most=3):
    """Rows are ids, labels and whole vectors of one length."""
    found = set()
    for a, label, v in rows:
        if a % every:
            continue
        ranked = sorted((-int(v @ w), i, other) for i, other, w in rows)
        for score, p, _ in [r for r in ranked if r[2] == label and r[1] != a][:positives]:
            fit = [(-s, i) for s, i, other in ranked if other != label and 50 * -score <= 100 * -s <= 95 * -score][:most]
            found |= {(a, p, rank, i, -score, s) for rank, (s, i) in enumerate(fit, 1)}
    return found


@pytest.mark.parametrize(("part", "block"), [(4000, 4096), (9, 60)])
def test_negatives_equal_the_plain_ones(spark, monkeypatch, part, block):
    for name, value in (("PART", part), ("BLOCK", block)):
        monkeypatch.setattr(negatives, name, value)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8))
    vectors = [centres[i % 6] + 0.4 * rng.normal(size=8) for i in range(240)] + [centres[0]] * 40 + [np.zeros(8)] * 12
    rows = [(i, int(rng.integers(3)), v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, 1, None), (1001, None, [1.0] * 8), (1002, 1, [float("nan")] * 8), (1003, 1, [None] * 8), (1004, 1, []),
           (1005, 1, [float("inf")] * 8), (1010, 1, [1.0, 2.0]), (None, 1, [9.0] * 8), rows[7], rows[7]]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows + odd], "vec_id bigint, label int, embedding array<float>, id string, block int")
    found = [tuple(r) for r in negatives.hard_negatives(table, "vec_id % 5 = 0").collect()]
    whole = [(i, label, np.floor(256 * np.array(v, np.float32).astype(float)).astype(np.int64)) for i, label, v in rows]
    assert len(found) == len(set(found)) and set(found) == plain_negatives(whole, 5)


def test_members_leave_the_list_early():
    """In clustered data, members stop before the end of the list and still have the best rows."""
    rng = np.random.default_rng(5)
    vectors = np.rint(256 * np.concatenate([c + 0.05 * rng.normal(size=(3000, 4)) for c in np.eye(4)[:2]]))
    members, place = vectors[:20], np.arange(20)
    bounds = negatives.upper_bounds(vectors, members, negatives.unit(members.mean(0)[None])[0])
    anywhere, label = np.tile([-np.inf, np.inf], (20, 1, 1)), np.zeros(len(vectors), np.int64)
    assert (bounds * np.linalg.norm(members, axis=1).min() + 1e-3 >= (members @ vectors.T).min(0)).all()
    far = np.argsort(-bounds)[4000:]
    hidden = vectors.copy()
    hidden[far] = np.nan  # reading these would spoil the result
    best = [negatives.walk(members, label[:20], place, anywhere, 5, True, v, label, bounds) for v in (vectors, hidden)]
    assert (best[0] == best[1]).all()
    expected = np.sort(np.where(place[:, None] == np.arange(len(vectors)), -np.inf, members @ vectors.T), 1)[:, -5:]
    assert (best[0][:, 0] // len(vectors) == expected).all()


def test_no_rows_no_negatives(spark):
    table = spark.createDataFrame([(5, 1, [1.0])], "vec_id bigint, label int, embedding array<float>")
    assert negatives.hard_negatives(table, "vec_id % 5 = 0").count() == 0
    assert negatives.hard_negatives(table.limit(0), "vec_id % 5 = 0").count() == 0
