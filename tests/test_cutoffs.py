"""Cut-offs and learning histories on made-up rows, against plain Python."""

import random
from collections import defaultdict

from opinio.operators.cutoffs import best_cutoffs, cutoff_scores
from opinio.plans.training import learning_history


def f1(rows, cut):
    tp = sum(z >= cut and y == 1 for z, y in rows)
    return 2 * tp / (sum(z >= cut for z, _ in rows) + sum(y for _, y in rows)) if tp else 0.0


def test_best_cutoff_equals_trying_all(spark):
    rng = random.Random(3)
    rows = [(g, rng.choice([rng.gauss(0, 2), 0.5, -1.0, float("inf"), float("-inf")]), rng.randint(0, 1)) for g in ["big"] * 8 + ["small"] for _ in range(60)]
    rows += [("no ones", 1.0, 0), ("one", -3.0, 1), ("tie", 2.0, 1), ("tie", 1.0, 0), ("tie", 0.0, 0), ("tie", -1.0, 1), ("tie", -1.0, 1)]
    groups = defaultdict(list)
    for g, z, y in rows:
        groups[g].append((z, y))
    want = {g: max((f1(r, z), z) for z, _ in r) for g, r in groups.items() if any(y for _, y in r)}
    table = spark.createDataFrame(rows, "g string, score double, label int")
    assert {r.g: (r.f1, r.cutoff_score) for r in best_cutoffs(table, ["g"]).collect()} == want


def test_groups_without_test_rows_score_nothing(spark):
    cutoffs = spark.createDataFrame([("a", 1.0), ("b", 0.0)], "g string, cutoff_score double")
    rows = spark.createDataFrame([("a", 1.0, 1), ("a", 0.5, 1), ("a", 2.0, 0), ("c", 1.0, 1)], "g string, score double, label int")
    found = {r.g: r[2:] for r in cutoff_scores(rows, cutoffs, ["g"]).collect()}
    assert found == {"a": (0.5, 0.5, 0.5, 0.8), "b": (0.0, 0.0, 0.0, 0.0)}


def test_learning_history(spark):
    # Right and wrong by epoch; a dot is an epoch without a row.
    items = {1: "RRR", 2: "WWR", 3: "RWR.R", 4: "RW.W", 5: "W", 6: ".R", 7: "RWRW"}
    rows = [("run", "test", i, e, 1, int(c == "R")) for i, marks in items.items() for e, c in enumerate(marks, 1) if c != "."]
    found = learning_history(spark.createDataFrame(rows, "run string, split string, item_id long, epoch int, label int, prediction int"))
    assert {r.item_id: (r.epochs, r.wrong_epochs, r.forgotten, r.learned_epoch) for r in found.collect()} == {
        1: (3, 0, 0, 1), 2: (3, 2, 0, 3), 3: (4, 1, 1, 3), 4: (3, 2, 1, None), 5: (1, 1, 0, None), 6: (1, 0, 0, 2), 7: (4, 2, 2, None)}
