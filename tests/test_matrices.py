"""Sparse and dense matrix operators on small known matrices."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kgrank.operators import dense, sparse

A = [(0, 0, 1.0), (0, 2, 2.0), (1, 1, 3.0)]
B = [(0, 0, 4.0), (1, 1, 5.0), (2, 0, 8.0), (2, 1, -2.0)]
C = [(0, 0, 10.0), (1, 2, 7.0)]
D = [(0, [1.0, 0.0, 2.0]), (1, [0.0, 3.0, 0.0])]


def mat(spark, cells):
    return spark.createDataFrame(cells, "i long, j long, value double")


def rows(spark, data):
    return spark.createDataFrame(data, "i long, values array<double>")


def cells_of(df):
    return sorted((r.i, r.j, r.value) for r in df.collect())


def test_shape(spark):
    r = sparse.matrix_shape(mat(spark, A)).first()
    assert (r.n_rows, r.n_cols) == (2, 3)


def test_multiply(spark):
    assert cells_of(sparse.matrix_multiply(mat(spark, A), mat(spark, B))) == \
        [(0, 0, 20.0), (0, 1, -4.0), (1, 1, 15.0)]


def test_add_inner_and_outer(spark):
    assert cells_of(sparse.matrix_add(mat(spark, A), mat(spark, C), how="inner")) == [(0, 0, 11.0)]
    assert cells_of(sparse.matrix_add(mat(spark, A), mat(spark, C))) == \
        [(0, 0, 11.0), (0, 2, 2.0), (1, 1, 3.0), (1, 2, 7.0)]


def test_add_declared_shapes_must_agree(spark):
    with pytest.raises(sparse.ShapeMismatch):
        sparse.matrix_add(mat(spark, A), mat(spark, B), shape_a=(2, 3), shape_b=(3, 2))


def test_multiply_reciprocal(spark):
    got = cells_of(sparse.matrix_multiply_reciprocal(mat(spark, A), mat(spark, B)))
    assert [c[:2] for c in got] == [(0, 0), (0, 1), (1, 1)]
    assert [c[2] for c in got] == pytest.approx([0.5, -1.0, 0.6])


def test_scale_divide_transpose(spark):
    assert cells_of(sparse.matrix_scale(mat(spark, A), 2)) == [(0, 0, 2.0), (0, 2, 4.0), (1, 1, 6.0)]
    assert cells_of(sparse.matrix_divide_scalar(mat(spark, A), 2)) == [(0, 0, 0.5), (0, 2, 1.0), (1, 1, 1.5)]
    assert cells_of(sparse.matrix_transpose(mat(spark, A))) == [(0, 0, 1.0), (1, 1, 3.0), (2, 0, 2.0)]


def test_divide_by_zero_follows_ieee(spark):
    m = mat(spark, [(0, 0, 1.0), (0, 1, -2.0), (1, 0, 0.0), (1, 1, -0.0)])
    got = {(r.i, r.j): r.value for r in sparse.matrix_divide_scalar(m, 0.0).collect()}
    assert got[(0, 0)] == math.inf and got[(0, 1)] == -math.inf
    assert math.isnan(got[(1, 0)]) and math.isnan(got[(1, 1)])


def test_reciprocal_of_signed_zero(spark):
    got = {(r.i, r.j): r.value for r in sparse.matrix_reciprocal(mat(spark, [(0, 0, 0.0), (0, 1, -0.0)])).collect()}
    assert got == {(0, 0): math.inf, (0, 1): -math.inf}


def test_constant_vector(spark):
    assert sorted(tuple(r) for r in sparse.constant_vector(spark, 3, 0.5).collect()) == \
        [(0, 0.5), (1, 0.5), (2, 0.5)]


def test_distance_pairs_by_index(spark):
    x = spark.createDataFrame([(0, 4.0), (1, -8.0), (2, -9.0)], "i long, value double")
    y = spark.createDataFrame([(2, -5.0), (0, 2.0), (1, -3.0)], "i long, value double")
    assert sparse.euclidean_distance(x, y).first()[0] == pytest.approx(math.sqrt(45), abs=1e-15)
    z = spark.createDataFrame([(0, 3.0)], "i long, value double")
    # An index missing from one side counts as zero there.
    assert sparse.euclidean_distance(x, z).first()[0] == pytest.approx(math.sqrt(1 + 64 + 81))


def test_dense_operators(spark):
    d = rows(spark, D)
    assert sorted((r.i, list(r.values)) for r in dense.dense_scale(d, 2).collect()) == \
        [(0, [2.0, 0.0, 4.0]), (1, [0.0, 6.0, 0.0])]
    cells = cells_of(dense.dense_to_entries(d))
    assert cells == sorted(A + [(0, 1, 0.0), (1, 0, 0.0), (1, 2, 0.0)])
    assert sorted((r.i, list(r.values)) for r in dense.entries_to_dense(mat(spark, A)).collect()) == \
        [(0, [1.0, 0.0, 2.0]), (1, [0.0, 3.0, 0.0])]
    assert sorted((r.i, list(r.values)) for r in dense.dense_transpose(d).collect()) == \
        [(0, [1.0, 0.0]), (1, [0.0, 3.0]), (2, [2.0, 0.0])]


def test_dense_transpose_orders_rows_by_index_and_round_trips(spark):
    d = rows(spark, [(7, [1.0, 2.0]), (3, [3.0, 4.0]), (5, [5.0, 6.0])])
    t = dense.dense_transpose(d)
    assert sorted((r.i, list(r.values)) for r in t.collect()) == [(0, [3.0, 5.0, 1.0]), (1, [4.0, 6.0, 2.0])]
    back = sorted((r.i, list(r.values)) for r in dense.dense_transpose(t).collect())
    assert back == [(0, [3.0, 4.0]), (1, [5.0, 6.0]), (2, [1.0, 2.0])]


def test_ragged_rows_are_rejected(spark):
    with pytest.raises(ValueError):
        dense.dense_transpose(rows(spark, [(0, [1.0]), (1, [1.0, 2.0])]))


def test_entries_to_dense_rejects_cells_outside_width(spark):
    with pytest.raises(ValueError):
        dense.entries_to_dense(mat(spark, A), width=2)


cells = st.lists(st.tuples(st.integers(0, 5), st.integers(0, 5),
                           st.integers(-64, 64).map(lambda v: v / 8)), max_size=25)


@settings(max_examples=12, deadline=None)
@given(cells, cells)
def test_product_matches_numpy_and_transposes(spark, a, b):
    """(AB)^T = B^T A^T, and both equal the dense product on stored cells."""
    left, right = mat(spark, a), mat(spark, b)
    left, right = sparse.coalesce_cells(left), sparse.coalesce_cells(right)
    dl, dr = np.zeros((6, 6)), np.zeros((6, 6))
    for i, j, v in a:
        dl[i, j] += v
    for i, j, v in b:
        dr[i, j] += v
    got = np.zeros((6, 6))
    for r in sparse.matrix_multiply(left, right).collect():
        got[r.i, r.j] = r.value
    assert np.allclose(got, dl @ dr)
    ab_t = cells_of(sparse.matrix_transpose(sparse.matrix_multiply(left, right)))
    bt_at = cells_of(sparse.matrix_multiply(sparse.matrix_transpose(right), sparse.matrix_transpose(left)))
    assert ab_t == bt_at
