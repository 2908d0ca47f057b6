"""Codebooks and codes against Lloyd's method without trees, on small made-up vectors."""

import hashlib

import numpy as np
import pytest

from spendscope.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code int, error string"


def nearest(points, codebooks):
    """Each part's nearest entry and its squared distance, by comparing all of them."""
    gaps = ((points[:, :, None] - codebooks[:, None]) ** 2).sum(-1)
    return gaps.argmin(2), gaps.min(2)


@pytest.mark.parametrize("shape", ["clusters", "ties", "same", "few entries", "one vector"])
def test_trees_find_the_nearest_entries(shape):
    draw = np.random.default_rng(4)
    n = 1 if shape == "one vector" else 3000
    points = draw.integers(-3, 4, (4, n, 3))
    if shape == "clusters":
        points = points + draw.integers(-500, 500, (4, 40, 3))[:, np.r_[:40, draw.integers(0, 40, n - 40)]]
    if shape == "same":
        points[:] = 2
    codebooks = points[:, : {"few entries": 5, "clusters": 40}.get(shape, 64)].copy()
    codes, sums, counts, settled = vector_codes.assign(points, codebooks)
    expected, _ = nearest(points, codebooks)
    assert (codes == expected).all()
    for book in range(4):
        for entry in range(codebooks.shape[1]):
            members = points[book][expected[book] == entry]
            assert counts[book, entry] == len(members) and (sums[book, entry] == members.sum(0)).all()
    assert settled["whole"] + settled["compared"] == 4 * n
    if shape == "clusters":
        assert settled["whole"] > 3 * n and settled["pruned_pairs"]


def test_codes_equal_the_plain_method(spark):
    draw = np.random.default_rng(1)
    rows = [(int(i), draw.normal(0, 1 + i % 3, 32).tolist(), int(i % 5) or None, 1, "x") for i in draw.permutation(700)]
    odd = [(900, None, 1, 1, ""), (901, [1.0] * 31 + [None], 1, 1, ""), (902, [float("inf")] * 32, 1, 1, ""), (-5, [float("nan")] * 32, 1, 1, "")]
    rows += [rows[3], *odd]
    found = {r["vec_id"]: r for r in vector_codes.compress(spark.createDataFrame(rows, SCHEMA)).collect()}
    kept = sorted((r for r in rows if r not in odd), key=lambda r: r[0])
    points = np.floor(np.array([np.float32(r[1]) for r in kept], np.float64) * 256).astype(int).reshape(len(kept), 16, 2).transpose(1, 0, 2)
    assert len({r[0] for r in kept[:64]}) == 64 or rows[3][0] < 64
    codebooks = points[:, :64].copy()
    for _ in range(2):
        codes, _ = nearest(points, codebooks)
        for book in range(16):
            for entry in range(64):
                if (codes[book] == entry).any():
                    codebooks[book, entry] = points[book][codes[book] == entry].sum(0) // (codes[book] == entry).sum()
    codes, errors = nearest(points, codebooks)
    marks = hashlib.sha256(",".join(str(c) for c in codebooks.ravel()).encode()).hexdigest()
    by_label: dict = {}
    for i, row in enumerate(kept):
        by_label[row[2]] = by_label.get(row[2], 0) + int(errors[:, i].sum())
    assert found.keys() == {r[0] for r in kept}
    for i, row in enumerate(kept):
        got = found[row[0]]
        assert got["code"] == "".join(f"{c:02x}" for c in codes[:, i]) and got["error"] == errors[:, i].sum()
        assert got["label_error"] == by_label[row[2]] and got["codebooks_sha256"] == marks


def test_no_vectors_and_unfit_ones(spark):
    def frame(*vectors):
        return spark.createDataFrame([(i, v, None, 1, "") for i, v in enumerate(vectors)], SCHEMA)

    assert vector_codes.compress(frame()).collect() == []
    assert vector_codes.compress(frame(None)).collect() == []
    assert [r["error"] for r in vector_codes.compress(frame([0.5] * 16)).collect()] == [0]
    with pytest.raises(Exception, match="larger than"):
        vector_codes.compress(frame([1e30] * 16)).collect()
    with pytest.raises(Exception, match="same number"):
        vector_codes.compress(frame([1.0] * 16, [1.0] * 32)).collect()
