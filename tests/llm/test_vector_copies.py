"""Near copies among vectors, against all pairs of small tables made for the tests."""

import numpy as np

from opinio.llm.vector_copies import similar_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, node string, links string"


def all_pairs(rows, similarity):
    """Links and components of rows (id, vector), by comparing everything with everything."""
    usable = [i for i, (_, v) in enumerate(rows) if v and None not in v and np.isfinite(np.float32(v)).all() and any(v)]
    width = max(len(rows[i][1]) for i in usable)
    full = np.array([np.append(np.float32(rows[i][1]), np.zeros(width - len(rows[i][1]))) for i in usable], np.float64)
    full /= np.linalg.norm(full, axis=1, keepdims=True)
    linked = full @ full.T >= similarity
    np.fill_diagonal(linked, False)
    links, root = [0] * len(rows), list(range(len(rows)))
    for a, i in enumerate(usable):
        links[i] = int(linked[a].sum())
        for b in np.flatnonzero(linked[a]):
            old, new = root[i], root[usable[b]]
            root = [new if r == old else r for r in root]
    named = {r: min((rows[i][0] for i in range(len(rows)) if root[i] == r and rows[i][0] is not None), default=None) for r in root}
    return sorted(((rows[i][0], links[i], named[root[i]], rows[i][0] == named[root[i]]) for i in range(len(rows))), key=str)


def test_equals_all_pairs(spark):
    rng = np.random.default_rng(3)
    middle = rng.standard_normal((12, 24))
    # One very large group, groups of a few, vectors on their own, and repeats.
    vectors = [*(middle[0] + 0.12 * rng.standard_normal((150, 24))), *(np.repeat(middle[1:], 5, axis=0) + 0.15 * rng.standard_normal((55, 24))),
               *rng.standard_normal((80, 24))]
    vectors = [v.tolist() for v in vectors]
    rows = [(i + 7, v) for i, v in enumerate([*vectors, vectors[3], vectors[3], vectors[-1], (3 * np.array(vectors[-2])).tolist()])]
    rows += [(900, None), (901, []), (902, [0.0] * 24), (903, [1.0, None]), (904, [float("nan")] * 24), (905, [float("inf"), 1.0]),
             (906, [1e30, 1e30]), (906, [1e30, 1e30]), (906, [0.0, 1e-30]), (None, vectors[4]), (-5, vectors[160])]
    table = spark.createDataFrame([(i, v, 1, "x", "y") for i, v in rows], SCHEMA).repartition(5)
    found = sorted((tuple(r) for r in similar_vectors(table).collect()), key=str)
    assert found == all_pairs(rows, 0.9)


def test_recall_just_above_the_threshold(spark):
    rng = np.random.default_rng(4)
    left = rng.standard_normal((1500, 48))
    left /= np.linalg.norm(left, axis=1, keepdims=True)
    aside = rng.standard_normal(left.shape)
    aside -= (aside * left).sum(axis=1, keepdims=True) * left
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    level = rng.uniform(0.88, 0.93, (len(left), 1))
    right = level * left + np.sqrt(1 - level ** 2) * aside
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([left, right]))]
    found = {r.vec_id: r.n_links for r in similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    true = (level[:, 0] >= 0.9).tolist()
    assert all(found[i] == 0 for i in range(len(left)) if not true[i])
    assert sum(found[i] == 1 for i in range(len(left)) if true[i]) >= 0.95 * sum(true)


def test_empty_table(spark):
    assert similar_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
