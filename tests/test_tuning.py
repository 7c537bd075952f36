"""Cross-validation of the vector text models on a small separable corpus."""

from opinio.functions import text as tx
from opinio.plans import sentiment as st


def corpus(spark):
    # Made-up reviews: "great"/"clean" mark class 1, "dirty"/"rude" class 0,
    # with shared filler words and an odd empty review.
    pos = ["great clean room", "clean great staff", "great view clean", "very great stay clean"]
    neg = ["dirty rude staff", "rude dirty room", "dirty view rude", "very rude stay dirty"]
    rows = []
    for i in range(36):
        text, label = (pos[i % 4], 1) if i % 2 == 0 else (neg[i % 4], 0)
        rows.append((i, text, label, (i // 2) % 3))
    rows.append((99, "", 1, 0))
    df = spark.createDataFrame(rows, "review_id long, text string, label int, fold int")
    toks = tx.tokenize_whitespace("text")
    return df.withColumn("grams", tx.ngrams(toks, 1, 2)).drop("text")


def test_every_setting_scored_on_every_fold(spark):
    docs = corpus(spark)
    lr_grid = ((1.0, 50), (1.0, 100))
    rf_grid = ((5, None), (5, 2))
    scores = st.cross_validate_vector_models(docs, k=3, max_ngrams=(1, 2), logistic_grid=lr_grid,
                                             forest_grid=rf_grid, parallelism=2)
    want = {("logistic_regression", n, key) for n in (1, 2) for key in lr_grid}
    want |= {("random_forest", n, key) for n in (1, 2) for key in rf_grid}
    assert set(scores) == want
    for key, f1s in scores.items():
        assert len(f1s) == 3
        assert all(0.0 <= f <= 1.0 for f in f1s)
    # The logistic model separates the classes on every fold.
    assert min(scores[("logistic_regression", 1, (1.0, 50))]) > 0.9


def test_converged_fit_serves_larger_cap(spark):
    docs = corpus(spark)
    scores = st.cross_validate_vector_models(docs, k=3, max_ngrams=(1,), logistic_grid=((1.0, 200), (1.0, 400)),
                                             forest_grid=(), parallelism=1)
    assert scores[("logistic_regression", 1, (1.0, 200))] == scores[("logistic_regression", 1, (1.0, 400))]


def test_macro_f1_by_hand(spark):
    rows = [(1, 1), (1, 1), (1, 0), (0, 0), (0, 1)]
    pred = spark.createDataFrame(rows, "label int, prediction int")
    # class 1: tp 2, fp 1, fn 1 -> F1 2/3; class 0: tp 1, fp 1, fn 1 -> F1 1/2
    assert abs(st.macro_f1(pred) - (2 / 3 + 1 / 2) / 2) < 1e-12
    only_ones = spark.createDataFrame([(1, 1), (1, 1)], "label int, prediction int")
    assert st.macro_f1(only_ones) == 0.5


def test_macro_f1_evaluator_in_cross_validator(spark):
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.linalg import Vectors, VectorUDT
    from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType
    from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
    from opinio.operators.evaluation import MacroF1Evaluator

    ev = MacroF1Evaluator()
    pred = spark.createDataFrame([(1, 1.0), (1, 1.0), (1, 0.0), (0, 0.0), (0, 1.0)], "label int, prediction double")
    assert abs(ev.evaluate(pred) - (2 / 3 + 1 / 2) / 2) < 1e-12
    # Made-up points: class 1 has a positive first coordinate.
    rows = [(Vectors.dense([x, 1.0]), 1.0 if x > 0 else 0.0, i % 3)
            for i, x in enumerate([-3.0, -2.0, -1.5, -1.0, -0.5, 0.5, 1.0, 1.5, 2.0, 3.0, -2.5, 2.5])]
    schema = StructType([StructField("features", VectorUDT()), StructField("label", DoubleType()),
                         StructField("fold", IntegerType())])
    data = spark.createDataFrame(rows, schema)
    lr = LogisticRegression()
    grid = ParamGridBuilder().addGrid(lr.regParam, [0.01, 100.0]).build()
    cv = CrossValidator(estimator=lr, estimatorParamMaps=grid, evaluator=ev, foldCol="fold", numFolds=3)
    model = cv.fit(data)
    assert len(model.avgMetrics) == 2
    assert model.avgMetrics[0] >= model.avgMetrics[1]
    assert model.avgMetrics[0] > 0.9


def test_weights_of_all_contexts_are_stored_in_columns(spark):
    from glob import glob
    from opinio.plans.sentiment import cross_validate_nb
    from opinio.session import shared_dir
    docs = spark.createDataFrame([(i, i % 2, i % 3, ["good" if i % 2 else "bad", "room"]) for i in range(24)],
                                 "review_id long, label int, fold int, grams array<string>")
    stored = f"{shared_dir(spark)}/opinio-out/tuning_weights/*"
    before = set(glob(stored))
    assert {r.mean_macro_f1 for r in cross_validate_nb(docs).collect()} == {1.0}
    (path,) = set(glob(stored)) - before
    assert spark.read.parquet(path).columns == ["cf", "cn", "review_id", "term", "label", "train", "weight"]
