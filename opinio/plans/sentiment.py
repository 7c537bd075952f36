"""Sentiment model jobs: vocabulary, TF-IDF, Naive Bayes, logistic
regression, random forest, tuning, reports and explanations."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opinio.functions import text as tx
from opinio.operators import bayes, evaluation as ev, features as fe, forest, logistic
from opinio.operators.stemming import stem_tokens
from opinio.operators.text_model import TextModel
from opinio.plans import labels as lb
from opinio.session import cut_lineage, new_output_path
from opinio.sources.tables import write_table

MIN_DF = 3
#: Reviews in one partition while their n-grams are weighed, and the fewest partitions.
WEIGHT_ROWS, WEIGHT_PARTITIONS = 10_000, 8
TOP_N = 20


def tokenized(spark: SparkSession, root: str, stem: bool = False, raw: DataFrame | None = None) -> DataFrame:
    """Split, labelled corpus with the tokens of the combined cleaned text; ``raw`` stands for the whole feed if given."""
    corpus = lb.split_corpus(spark, root, raw).select("review_id", "review_text", "label", "split")
    corpus = corpus.withColumn("tokens", tx.tokenize_whitespace("review_text")).drop("review_text")
    return corpus.withColumn("tokens", stem_tokens("tokens")) if stem else corpus


def featurized(spark: SparkSession, root: str, stem: bool = False, hi: int = 3) -> DataFrame:
    """Split, labelled corpus with 1..hi-grams of the combined cleaned text."""
    return tokenized(spark, root, stem).withColumn("grams", tx.ngrams("tokens", 1, hi)).drop("tokens")


class TextFeatures:
    """Vocabulary and TF-IDF weights fitted on the training rows of a corpus.

    Tokens are stored and n-grams made from them where they are read, as they
    take several times the room. Weights are built when first asked for.
    """

    def __init__(self, docs: DataFrame, min_df: int = MIN_DF, with_ids: bool = False, hi: int = 3):
        self.stored, self.hi = cut_lineage(docs), hi
        self.docs = self._with_grams(self.stored)
        train = self.docs.where(F.col("split") == "train")
        self.n_train = train.count()
        vocab = fe.term_vocabulary(train, "grams", min_df, with_ids=with_ids)
        self.vocab = cut_lineage(fe.with_idf(vocab, self.n_train))

    def _with_grams(self, docs: DataFrame) -> DataFrame:
        return docs.withColumn("grams", tx.ngrams("tokens", 1, self.hi)).drop("tokens") if "tokens" in docs.columns else docs

    def weighed(self) -> DataFrame:
        """Reviews are dealt out while they are still tokens, so that n-grams are counted and scaled where they are made."""
        parts = max(WEIGHT_PARTITIONS, -(-self.stored.count() // WEIGHT_ROWS))
        own = [c for c in ("label", "split") if c in self.stored.columns]
        return fe.tfidf(self._with_grams(self.stored.repartition(parts, "review_id")), self.vocab, keep=own)

    @cached_property
    def weights(self) -> DataFrame:
        spark = self.stored.sparkSession
        return spark.read.parquet(write_table(self.weighed(), new_output_path(spark, "text_weights")))

    def train_weights(self):
        """Weights say themselves which part their review is in, so that they aren't shuffled to find it."""
        return self.weights.where(F.col("split") == "train")


def _nb_fit(spark, root, stem=False, hi=3, alpha=1.0):
    feats = TextFeatures(tokenized(spark, root, stem), hi=hi)
    return feats, cut_lineage(bayes.fit(feats.train_weights(), feats.docs.where(F.col("split") == "train"), feats.vocab, alpha, (0.5, 0.5)))


def _nb(spark, root, stem=False, hi=3, alpha=1.0):
    feats, model = _nb_fit(spark, root, stem, hi, alpha)
    scored = bayes.score(feats.weights, feats.docs.select("review_id", "split", "label"), model)
    scored = cut_lineage(scored.select("review_id", "split", "label", "prediction", "probability"))
    return feats, model, scored


def term_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    feats = TextFeatures(tokenized(spark, root), with_ids=True)
    return feats.vocab.select("term", "term_id", "doc_count")


def tfidf(spark: SparkSession, root: str) -> DataFrame:
    feats = TextFeatures(tokenized(spark, root))
    return feats.weights.select("review_id", "term", "weight")


def naive_bayes_model(spark: SparkSession, root: str) -> DataFrame:
    return _nb_fit(spark, root)[1]


def naive_bayes_score(spark: SparkSession, root: str) -> DataFrame:
    _, _, scored = _nb(spark, root)
    return scored


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    _, _, scored = _nb(spark, root)
    return ev.classification_report(scored.where(F.col("split") == "test"))


def overfit(scored: DataFrame) -> DataFrame:
    """Macro accuracy/precision/recall/F1 on train and test, and the gap."""
    s = ev.scores(ev.confusion_matrix(scored, ["split"]), ["split"], averages=("macro",))
    long = s.select("split", F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("v"))
                                                 for m in ("accuracy", "precision", "recall", "f1")])).alias("r"))
    wide = long.groupBy("r.metric").pivot("split", ["train", "test"]).agg(F.first("r.v"))
    return wide.select(F.col("metric"), "train", "test", (F.col("train") - F.col("test")).alias("gap"))


def overfit_report(spark: SparkSession, root: str) -> DataFrame:
    _, _, scored = _nb(spark, root)
    return overfit(scored)


def compare_models(spark: SparkSession, root: str) -> DataFrame:
    """Naive Bayes test scores beside an always-majority baseline."""
    _, _, scored = _nb(spark, root)
    counts = dict(scored.where(F.col("split") == "train").groupBy("label").count().collect())
    majority = 1 if counts.get(1, 0) >= counts.get(0, 0) else 0
    test = scored.where(F.col("split") == "test")
    both = (test.select(F.lit("naive_bayes").alias("model"), "label", "prediction")
            .unionByName(test.select(F.lit("majority").alias("model"), "label",
                                     F.lit(majority).cast("int").alias("prediction"))))
    s = ev.scores(ev.confusion_matrix(both, ["model"]), ["model"], averages=("macro",))
    return s.select("model", "accuracy", "precision", "recall", "f1")


def log_ratio_weights(model: DataFrame) -> DataFrame:
    """gap = log-likelihood of class 1 minus class 0, per term."""
    return model.groupBy("term").agg(
        (F.max(F.when(F.col("label") == 1, F.col("log_likelihood")))
         - F.max(F.when(F.col("label") == 0, F.col("log_likelihood")))).alias("weight"))


def top_terms(weights: DataFrame, n: int = TOP_N, order: str = "abs") -> DataFrame:
    """The first ``n`` terms by |weight| (or weight desc/asc), ties by term."""
    key = {"abs": F.abs(F.col("weight")).desc(), "high": F.col("weight").desc(),
           "low": F.col("weight").asc()}[order]
    top = weights.orderBy(key, F.col("term")).limit(n)
    # ``n`` rows: the ranking window is bounded.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(key, F.col("term"))).cast("int"))


def top_terms_log_ratio(spark: SparkSession, root: str) -> DataFrame:
    _, model = _nb_fit(spark, root)
    return top_terms(log_ratio_weights(model)).select("rank", "term", F.col("weight").alias("gap"))


def top_terms_abs(spark: SparkSession, root: str) -> DataFrame:
    _, model = _nb_fit(spark, root)
    return top_terms(log_ratio_weights(model)).select("rank", "term", "weight")


def top_terms_signed(spark: SparkSession, root: str) -> DataFrame:
    _, model = _nb_fit(spark, root)
    w = log_ratio_weights(model)
    hi = top_terms(w, order="high").select(F.lit("high").alias("side"), "rank", "term", "weight")
    lo = top_terms(w, order="low").select(F.lit("low").alias("side"), "rank", "term", "weight")
    return hi.unionByName(lo)


def train_sentiment_nb(spark: SparkSession, root: str) -> DataFrame:
    """Stemmed 1-3-gram TF-IDF, Naive Bayes with an even prior; test predictions.

    Saves the model table, the classification report with the train/test
    gap, and the 20 terms with the largest log-likelihood gap.
    """
    feats, model, scored = _nb(spark, root, stem=True)
    TextModel("naive_bayes", feats.vocab, model).save(new_output_path(spark, "sentiment_nb_model"))
    test = scored.where(F.col("split") == "test")
    write_table(ev.classification_report(test), new_output_path(spark, "sentiment_nb_report"))
    write_table(overfit(scored), new_output_path(spark, "sentiment_nb_gap"))
    write_table(top_terms(log_ratio_weights(model)), new_output_path(spark, "sentiment_nb_top_terms"))
    return test.select("review_id", "label", "prediction", "probability")


def text_vectors(feats: TextFeatures) -> tuple[DataFrame, DataFrame]:
    """The vocabulary with its term ids, and the documents with their vectors."""
    vocab = cut_lineage(fe.ordered_index(feats.vocab.select("term", "idf"), "term"))
    return vocab, fe.tfidf_vectors(feats.docs, vocab)


def balanced(df: DataFrame) -> DataFrame:
    """weight = N / (2 * n_class) on training rows."""
    w = Window.partitionBy()
    counts = df.groupBy("label").agg(F.count(F.lit(1)).alias("__n"))
    counts = counts.withColumn("weight", F.sum("__n").over(w) / (2 * F.col("__n")))
    return df.join(F.broadcast(counts.select("label", "weight")), "label")


def _prob1(col: str = "probability"):
    from pyspark.ml.functions import vector_to_array
    return vector_to_array(F.col(col))[1]


def fit_logistic(train: DataFrame, c: float = 10.0, max_iter: int = 1000):
    return logistic.fit(train, c, max_iter)


def fit_forest(train: DataFrame, trees: int = 100, depth: int = 30):
    return forest.fit(train, trees, depth)


def train_sentiment_lr(spark: SparkSession, root: str, c: float = 10.0, max_iter: int = 1000) -> DataFrame:
    """Class-balanced L2 logistic regression (C = 10) on the same features."""
    feats = TextFeatures(tokenized(spark, root, stem=True))
    vocab, vec = text_vectors(feats)
    model = fit_logistic(balanced(vec.where(F.col("split") == "train")), c, max_iter)
    TextModel("logistic_regression", vocab, model).save(new_output_path(spark, "sentiment_lr_model"))
    scored = (model.transform(vec).withColumn("probability", _prob1())
              .withColumn("prediction", F.when(F.col("probability") > 0.5, 1).otherwise(0).cast("int")))
    write_table(overfit(scored), new_output_path(spark, "sentiment_lr_gap"))
    coef = fe.term_weights(vocab, model.coefficients)
    write_table(top_terms(coef), new_output_path(spark, "sentiment_lr_top_terms"))
    return scored.where(F.col("split") == "test").select("review_id", "label", "prediction", "probability")


def train_sentiment_rf(spark: SparkSession, root: str, trees: int = 100, depth: int = 30) -> DataFrame:
    """Class-balanced random forest of 100 trees on the same features."""
    feats = TextFeatures(tokenized(spark, root, stem=True))
    vocab, vec = text_vectors(feats)
    model = fit_forest(balanced(vec.where(F.col("split") == "train")), trees, depth)
    TextModel("random_forest", vocab, model).save(new_output_path(spark, "sentiment_rf_model"))
    imp = fe.term_weights(vocab, model.importances)
    write_table(top_terms(imp, order="high"), new_output_path(spark, "sentiment_rf_top_terms"))
    scored = (model.transform(vec.where(F.col("split") == "test")).withColumn("probability", _prob1())
              .withColumn("prediction", F.col("prediction").cast("int")))
    return scored.select("review_id", "label", "prediction", "probability")


def top_terms_importance(spark: SparkSession, root: str, trees: int = 100, depth: int = 30) -> DataFrame:
    """The 20 terms with the highest importance in the sentiment forest."""
    feats = TextFeatures(tokenized(spark, root, stem=True))
    vocab, vec = text_vectors(feats)
    model = fit_forest(balanced(vec.where(F.col("split") == "train")), trees, depth)
    imp = fe.term_weights(vocab, model.importances)
    return top_terms(imp, order="high").select("rank", "term", F.col("weight").alias("importance"))


def sentiment_model_summary(spark: SparkSession, root: str) -> DataFrame:
    """The three text models side by side on one shared feature build.

    Stemmed 1-3-gram TF-IDF fitted once on the training rows feeds Naive
    Bayes (even prior), class-balanced logistic regression (C 10) and a
    class-balanced forest of 100 trees; an always-majority baseline (the
    commonest training label, ties 1) completes the table. One row per model:
    test accuracy and macro precision, recall and F1, the training macro F1,
    and the train-minus-test F1 gap.
    """
    feats, _, nb_scored = _nb(spark, root, stem=True)
    _, vec = text_vectors(feats)
    train = cut_lineage(balanced(vec.where(F.col("split") == "train")))
    weighed, grown = fit_logistic(train), fit_forest(train)
    counts = dict(nb_scored.where(F.col("split") == "train").groupBy("label").count().collect())
    majority = 1 if counts.get(1, 0) >= counts.get(0, 0) else 0

    def rows(name, df):
        return df.select(F.lit(name).alias("model"), "split", F.col("label").cast("int").alias("label"),
                         F.col("prediction").cast("int").alias("prediction"))

    preds = (rows("naive_bayes", nb_scored)
             .unionByName(rows("logistic_regression", weighed.transform(vec)))
             .unionByName(rows("random_forest", grown.transform(vec)))
             .unionByName(rows("majority", nb_scored.withColumn("prediction", F.lit(majority)))))
    s = ev.scores(ev.confusion_matrix(preds, ["model", "split"]), ["model", "split"], averages=("macro",))
    test = s.where(F.col("split") == "test").select("model", "accuracy", "precision", "recall", "f1")
    train_f1 = s.where(F.col("split") == "train").select("model", F.col("f1").alias("train_f1"))
    return (test.join(train_f1, "model", "left")
            .select("model", "accuracy", "precision", "recall", "f1", "train_f1",
                    (F.col("train_f1") - F.col("f1")).alias("f1_gap")))


# --- hashed-feature model -------------------------------------------------

def hashed_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Non-blank combined reviews with length labels and word2 tokens minus stop words."""
    from opinio.plans.corpus import stop_lists
    from opinio.plans.sequences import length_labelled
    stops, negators = stop_lists(spark, root)
    words = set(stops) | set(negators)
    lookup = tx.map_literal({w: True for w in sorted(words)}, "boolean")
    df = length_labelled(spark, root).where(tx.is_nonblank("review_text"))
    toks = F.filter(tx.tokenize_word2("review_text"), lambda t: ~F.map_contains_key(lookup, t))
    return df.withColumn("tokens", toks).withColumn("label", F.col("sentiment"))


def hashed_features(spark: SparkSession, root: str, buckets: int = 10000) -> DataFrame:
    """Unsigned hashed word counts in 10,000 buckets, unit length, no IDF."""
    df = fe.hashed_features(hashed_corpus(spark, root), "tokens", buckets)
    return df.select("review_id", "features")


def _hashed_pipeline(buckets: int = 10000):
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.feature import HashingTF, Normalizer
    return Pipeline(stages=[HashingTF(inputCol="tokens", outputCol="tf", numFeatures=buckets),
                            Normalizer(inputCol="tf", outputCol="features", p=2.0),
                            NaiveBayes(featuresCol="features", labelCol="label", smoothing=1.0,
                                       modelType="multinomial")])


def hashed_split(spark: SparkSession, root: str) -> DataFrame:
    from opinio.operators import sampling as sp
    corpus = cut_lineage(hashed_corpus(spark, root))
    sample = cut_lineage(sp.sample_fraction(corpus, "review_id", 0.1, 42))
    return sp.random_split(sample, "review_id", 0.2, 42)


def train_hashed_nb(spark: SparkSession, root: str) -> DataFrame:
    """10% sample, 80/20 split, hashed features, Naive Bayes with a learned
    prior; writes the classification report and confusion matrix."""
    data = cut_lineage(hashed_split(spark, root))
    model = _hashed_pipeline().fit(data.where(F.col("split") == "train"))
    pred = (model.transform(data.where(F.col("split") == "test"))
            .withColumn("prediction", F.col("prediction").cast("int")))
    out = pred.select("review_id", F.col("label").cast("int"), "prediction")
    write_table(ev.classification_report(out), new_output_path(spark, "hashed_nb_report"))
    write_table(ev.confusion_matrix(out), new_output_path(spark, "hashed_nb_confusion"))
    return out


# --- tuning ---------------------------------------------------------------

ALPHAS = (0.1, 1.0, 5.0)
MAX_NGRAMS = (2, 3)


def cross_validate_nb(docs: DataFrame, k: int = 3, alphas=ALPHAS, max_ngrams=MAX_NGRAMS,
                      min_df: int = MIN_DF) -> DataFrame:
    """Mean, min and max held-out macro F1 per (max_ngram, alpha).

    All folds and settings run in one plan: every (fold, n-gram length)
    context is a grouping key, so vocabularies, IDF, norms and class sums
    of all contexts come from the same shuffles. ``docs`` has review_id,
    label, fold and grams (up to the longest n-gram).
    """
    tf = (docs.select("review_id", "label", "fold", F.explode("grams").alias("term"))
          .groupBy("review_id", "label", "fold", "term").agg(F.count(F.lit(1)).alias("tf"))
          .withColumn("n_tok", F.size(F.split("term", " "))))
    contexts = F.explode(F.array(*[F.struct(F.lit(f).alias("cf"), F.lit(n).alias("cn"))
                                   for f in range(k) for n in max_ngrams])).alias("ctx")
    occ = (tf.select("*", contexts).select("*", "ctx.cf", "ctx.cn").drop("ctx")
           .where(F.col("n_tok") <= F.col("cn")).withColumn("train", F.col("fold") != F.col("cf")))
    fold_sizes = dict(docs.groupBy("fold").count().collect())
    n_train = F.lit(None).cast("long")
    for f in range(k):
        n_train = F.when(F.col("cf") == f, F.lit(sum(v for g, v in fold_sizes.items() if g != f))).otherwise(n_train)
    ctx_keys = ["cf", "cn"]
    vocab = (occ.where("train").groupBy(*ctx_keys, "term").agg(F.count(F.lit(1)).alias("doc_count"))
             .where(F.col("doc_count") >= min_df)
             .withColumn("idf", F.log((1 + n_train) / (1 + F.col("doc_count"))) + 1))
    w = occ.join(vocab.select(*ctx_keys, "term", "idf"), ctx_keys + ["term"])
    w = w.withColumn("__w", F.col("tf") * F.col("idf"))
    w = w.withColumn("weight", F.col("__w") / F.sqrt(F.sum(F.col("__w") ** 2).over(
        Window.partitionBy(*ctx_keys, "review_id")))).drop("__w")
    # Every n-gram is there once for each context, so the table is stored in columns, which compress well.
    w = w.select(*ctx_keys, "review_id", "term", "label", "train", "weight")
    w = docs.sparkSession.read.parquet(write_table(w, new_output_path(docs.sparkSession, "tuning_weights")))
    train = w.where("train")
    sum_ct = train.groupBy(*ctx_keys, "term").agg(
        *[F.sum(F.when(F.col("label") == c, F.col("weight")).otherwise(0.0)).alias(f"ct{c}") for c in (0, 1)])
    sum_c = train.groupBy(*ctx_keys).agg(
        *[F.sum(F.when(F.col("label") == c, F.col("weight")).otherwise(0.0)).alias(f"c{c}") for c in (0, 1)])
    v = vocab.groupBy(*ctx_keys).agg(F.count(F.lit(1)).alias("V"))
    held = (w.where(~F.col("train")).join(sum_ct, ctx_keys + ["term"], "left")
            .join(F.broadcast(sum_c), ctx_keys).join(F.broadcast(v), ctx_keys)
            .withColumn("alpha", F.explode(F.array(*[F.lit(a) for a in alphas]))))
    ll = lambda c: F.log((F.coalesce(F.col(f"ct{c}"), F.lit(0.0)) + F.col("alpha"))
                         / (F.col(f"c{c}") + F.col("alpha") * F.col("V")))
    sums = held.groupBy(*ctx_keys, "alpha", "review_id").agg(
        *[F.sum(F.col("weight") * ll(c)).alias(f"s{c}") for c in (0, 1)])
    held_docs = (docs.select("review_id", "label", F.col("fold").alias("cf"))
                 .withColumn("cn", F.explode(F.array(*[F.lit(n) for n in max_ngrams])))
                 .withColumn("alpha", F.explode(F.array(*[F.lit(a) for a in alphas]))))
    pred = (held_docs.join(sums, ctx_keys + ["alpha", "review_id"], "left")
            .withColumn("prediction", F.when(F.coalesce("s1", F.lit(0.0)) > F.coalesce("s0", F.lit(0.0)), 1)
                        .otherwise(0).cast("int")))
    sc = ev.scores(ev.confusion_matrix(pred, ctx_keys + ["alpha"]), ctx_keys + ["alpha"], averages=("macro",))
    per_setting = sc.groupBy(F.col("cn").cast("int").alias("max_ngram"), F.col("alpha").cast("double")).agg(
        F.avg("f1").alias("mean_macro_f1"), F.min("f1").alias("min_macro_f1"), F.max("f1").alias("max_macro_f1"))
    # Six settings: the ranking window is bounded.
    best = Window.orderBy(F.col("mean_macro_f1").desc(), F.col("alpha"), F.col("max_ngram"))
    return per_setting.withColumn("best", F.row_number().over(best) == 1)


def tune_naive_bayes(spark: SparkSession, root: str) -> DataFrame:
    """Three-fold grid search (longest n-gram x smoothing) by mean macro F1;
    the best setting is refitted on all training rows and saved."""
    from opinio.operators import sampling as sp
    docs = tokenized(spark, root, stem=True).where(F.col("split") == "train")
    docs = cut_lineage(sp.stratified_folds(docs, "review_id", "label", 3, 42))
    grams = tx.ngrams("tokens", 1, max(MAX_NGRAMS)).alias("grams")
    result = cut_lineage(cross_validate_nb(docs.select("review_id", "label", "fold", grams)))
    top = result.where("best").first()
    feats, model, _ = _nb(spark, root, stem=True, hi=int(top["max_ngram"]), alpha=float(top["alpha"]))
    write_table(model, new_output_path(spark, "tuned_nb_model"))
    return result.select("max_ngram", "alpha", "mean_macro_f1", "min_macro_f1", "max_macro_f1", "best")


# Settings searched for the vector models, in the order ties are broken.
# (C, iteration cap) for logistic regression; (trees, depth) for forests,
# where depth None means 30 cuts.
LOGISTIC_GRID = ((0.1, 1000), (0.1, 2000), (1.0, 1000), (1.0, 2000), (10.0, 1000), (10.0, 2000))
FOREST_GRID = ((50, None), (50, 10), (100, None), (100, 10))
MAX_FOREST_DEPTH = 30


macro_f1 = ev.macro_f1


def _predicted(model, rows: DataFrame) -> DataFrame:
    return model.transform(rows).select("label", F.col("prediction").cast("int").alias("prediction"))


def context_vectors(docs: DataFrame, fold: int, hi: int) -> tuple:
    """Training and held-out vectors of one cross-validation context.

    Folds other than ``fold`` fit the vocabulary and IDF; ``fold`` is held
    out. Terms are limited to ``hi`` tokens, so one n-gram column serves
    every n-gram length of the grid.
    """
    split = F.when(F.col("fold") == fold, "test").otherwise("train")
    grams = F.filter("grams", lambda g: F.size(F.split(g, " ")) <= hi)
    feats = TextFeatures(docs.select("review_id", "label", split.alias("split"), grams.alias("grams")))
    _, vec = text_vectors(feats)
    train = cut_lineage(balanced(vec.where(F.col("split") == "train")))
    return train, vec.where(F.col("split") == "test")


def _logistic_chain(train, held, c, caps, metric=macro_f1) -> dict:
    """Held-out ``metric`` for one C over increasing iteration caps.

    A fit that converges before its cap is the same model under every
    larger cap (the optimizer path is deterministic), so larger caps are
    fitted only when the smaller one ran out of iterations.
    """
    out = {}
    for i, cap in enumerate(caps):
        model = fit_logistic(train, c, cap)
        out[("logistic_regression", (c, cap))] = f1 = metric(_predicted(model, held))
        if model.steps < cap:
            for larger in caps[i + 1:]:
                out[("logistic_regression", (c, larger))] = f1
            break
    return out


def _forest_score(train, held, trees, depth) -> dict:
    model = fit_forest(train, trees, depth or MAX_FOREST_DEPTH)
    return {("random_forest", (trees, depth)): macro_f1(_predicted(model, held))}


def cross_validate_vector_models(docs: DataFrame, k: int = 3, max_ngrams=MAX_NGRAMS,
                                 logistic_grid=LOGISTIC_GRID, forest_grid=FOREST_GRID,
                                 parallelism: int = 4, metric=macro_f1) -> dict:
    """Per-fold held-out macro F1 (or another ``metric`` for logistic settings) of every logistic and forest setting,
    keyed by (model, longest n-gram, setting).

    Each (fold, n-gram length) context fits its features once. Model settings
    are fitted concurrently as separate Spark jobs, the way a parallel
    cross-validator does, also while the next context's features are built.
    """
    from concurrent.futures import ThreadPoolExecutor
    caps_by_c = {}
    for c, cap in logistic_grid:
        caps_by_c.setdefault(c, []).append(cap)
    per_fold, jobs = {}, []
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        for hi in max_ngrams:
            for fold in range(k):
                train, held = context_vectors(docs, fold, hi)
                jobs += [(hi, pool.submit(_logistic_chain, train, held, c, sorted(caps), metric)) for c, caps in caps_by_c.items()]
                jobs += [(hi, pool.submit(_forest_score, train, held, t, d)) for t, d in forest_grid]
        for hi, job in jobs:
            for (family, key), f1 in job.result().items():
                per_fold.setdefault((family, hi, key), []).append(f1)
    return per_fold


TUNING_SCHEMA = ("model string, max_ngram int, alpha double, c double, max_iter int, trees int, "
                 "max_depth int, mean_macro_f1 double, min_macro_f1 double, max_macro_f1 double, "
                 "best boolean, test_macro_f1 double")


def tune_sentiment_models(spark: SparkSession, root: str) -> DataFrame:
    """Three-fold grid search for the three text models, then a refit of each
    model's best setting on all training rows.

    Naive Bayes searches longest n-gram x smoothing, logistic regression
    n-gram x C x iteration cap, the forest n-gram x trees x depth (depth
    null: 30). Settings are ranked by mean
    held-out macro F1 (ties: the shorter n-gram, then grid order). The best
    of each model is refitted on the training rows, saved, and scored on
    the test rows (``test_macro_f1``).
    """
    from opinio.operators import sampling as sp
    docs = featurized(spark, root, stem=True, hi=max(MAX_NGRAMS)).where(F.col("split") == "train")
    docs = cut_lineage(sp.stratified_folds(docs.select("review_id", "label", "grams"), "review_id", "label", 3, 42))

    rows = []
    for r in cross_validate_nb(docs).collect():
        rows.append(dict(model="naive_bayes", max_ngram=r["max_ngram"], alpha=r["alpha"],
                         mean_macro_f1=r["mean_macro_f1"], min_macro_f1=r["min_macro_f1"],
                         max_macro_f1=r["max_macro_f1"], order=(r["max_ngram"], ALPHAS.index(r["alpha"]))))
    for (family, hi, key), f1s in cross_validate_vector_models(docs).items():
        row = dict(model=family, max_ngram=hi, mean_macro_f1=sum(f1s) / len(f1s),
                   min_macro_f1=min(f1s), max_macro_f1=max(f1s))
        if family == "logistic_regression":
            row.update(c=key[0], max_iter=key[1], order=(hi, LOGISTIC_GRID.index(key)))
        else:
            row.update(trees=key[0], max_depth=key[1], order=(hi, FOREST_GRID.index(key)))
        rows.append(row)

    best = {}
    for row in rows:
        cur = best.get(row["model"])
        if cur is None or (-row["mean_macro_f1"], row["order"]) < (-cur["mean_macro_f1"], cur["order"]):
            best[row["model"]] = row
    for family, row in best.items():
        row["test_macro_f1"] = _refit_best(spark, root, family, row)

    cols = [c.split()[0] for c in TUNING_SCHEMA.split(", ")]
    out = [tuple(row is best[row["model"]] if c == "best" else row.get(c) for c in cols) for row in rows]
    return spark.createDataFrame(out, TUNING_SCHEMA)


def _refit_best(spark: SparkSession, root: str, family: str, setting: dict) -> float:
    """Refit one tuned setting on all training rows, save it, and return its
    macro F1 on the test rows."""
    hi = setting["max_ngram"]
    if family == "naive_bayes":
        _, model, scored = _nb(spark, root, stem=True, hi=hi, alpha=setting["alpha"])
        write_table(model, new_output_path(spark, "tuned_nb_model"))
        return macro_f1(scored.where(F.col("split") == "test"))
    feats = TextFeatures(tokenized(spark, root, stem=True), hi=hi)
    _, vec = text_vectors(feats)
    train = balanced(vec.where(F.col("split") == "train"))
    if family == "logistic_regression":
        model = fit_logistic(train, setting["c"], setting["max_iter"])
        name = "tuned_lr_model"
    else:
        model = fit_forest(train, setting["trees"], setting["max_depth"] or MAX_FOREST_DEPTH)
        name = "tuned_rf_model"
    model.save(new_output_path(spark, name))
    return macro_f1(_predicted(model, vec.where(F.col("split") == "test")))


# --- the combined-text model ------------------------------------------------

COMBINED_GRID = ((0.1, 1000), (1.0, 1000))


def combined_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Lightly cleaned reviews, labelled by the score of their combined text, as stems without those of stop words."""
    from opinio.operators.lexicon import score_columns
    from opinio.operators.sampling import random_split
    from opinio.operators.stemming import stem
    from opinio.plans import corpus as cp
    corpus = cp.cleaned(spark, root, "script").select("review_id", tx.combine_text("positive_review", "negative_review").alias("text"))
    label = (F.col("score") >= 0).cast("int").alias("label")
    scored = cut_lineage(score_columns(corpus, {"score": "text"}, cp.lexicon(spark, root)).select("review_id", label, "text"))
    stops = cp.read_table(spark, root, "stop_words").select(stem("word").alias("stem")).distinct()
    dropped = tx.map_literal({w: True for w in sorted(cp.word_list(stops, "stem"))}, "boolean")
    tokens = F.filter(stem_tokens(tx.tokenize_alpha("text")), lambda t: ~F.map_contains_key(dropped, t))
    return random_split(scored, "review_id", 0.2, lb.SEED).select("review_id", "label", "split", tokens.alias("tokens"))


def accuracy(pred: DataFrame) -> float:
    return pred.agg(F.avg((F.col("label") == F.col("prediction")).cast("int"))).first()[0] or 0.0


def train_combined_lr(spark: SparkSession, root: str) -> DataFrame:
    """Logistic regression on combined-text labels, tuned by mean accuracy over five folds; test predictions.

    Longest term (2 or 3 stems) and strength of the penalty are searched. Writes the
    accuracy of all settings, the refitted model with its vocabulary, the report,
    the confusion matrix and the 20 highest and lowest coefficients.
    """
    from opinio.operators.sampling import stratified_folds
    corpus = cut_lineage(combined_corpus(spark, root))
    folds = cut_lineage(stratified_folds(corpus.where("split = 'train'"), "review_id", "label", 5, lb.SEED)
                        .select("review_id", "label", "fold", tx.ngrams("tokens", 1, max(MAX_NGRAMS)).alias("grams")))
    found = cross_validate_vector_models(folds, 5, MAX_NGRAMS, COMBINED_GRID, (), metric=accuracy)
    settings = [(hi, c, sum(values) / len(values)) for (_, hi, (c, _)), values in found.items()]
    write_table(spark.createDataFrame(settings, "max_ngram int, c double, mean_accuracy double"), new_output_path(spark, "combined_lr_grid"))
    hi, c, _ = max(settings, key=lambda row: (row[2], -row[0], -row[1]))

    vocab, vec = text_vectors(TextFeatures(corpus, hi=hi))
    model = fit_logistic(balanced(vec.where("split = 'train'")), c, 1000)
    TextModel("logistic_regression", vocab, model, hi).save(new_output_path(spark, "combined_lr_model"))
    scored = cut_lineage(model.transform(vec.where("split = 'test'")).select("review_id", "label", _prob1().alias("probability"))
                         .withColumn("prediction", (F.col("probability") > 0.5).cast("int")))
    write_table(ev.classification_report(scored), new_output_path(spark, "combined_lr_report"))
    write_table(ev.confusion_matrix(scored), new_output_path(spark, "combined_lr_confusion"))
    coefficients = fe.term_weights(vocab, model.coefficients)
    write_table(top_terms(coefficients, order="high").unionByName(top_terms(coefficients, order="low")), new_output_path(spark, "combined_lr_terms"))
    return scored.select("review_id", "label", "prediction", "probability")


# --- stemming and model persistence -----------------------------------------

def stem_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of the cleaned combined text replaced by their stems, through a
    dictionary built once per distinct token and joined back."""
    from opinio.operators.small import join_dimension
    from opinio.operators.stemming import stem_dictionary
    from opinio.plans.corpus import cleaned
    # Stored, as cleaning takes most of the time and the tokens are read several times.
    corpus = cut_lineage(cleaned(spark, root, "final").select(
        "review_id", tx.tokenize_whitespace(tx.combine_text("positive_review", "negative_review")).alias("tokens")))
    occ = corpus.select("review_id", F.posexplode("tokens").alias("pos", "token"))
    dictionary = cut_lineage(stem_dictionary(occ))
    stemmed = join_dimension(occ, dictionary, "token", "inner")
    out = stemmed.groupBy("review_id").agg(F.array_sort(F.collect_list(F.struct("pos", "stem"))).alias("__p"))
    out = out.select("review_id", F.transform("__p", lambda p: p["stem"]).alias("stems"))
    return (corpus.join(out, "review_id", "left")
            .select("review_id", F.coalesce("stems", F.array().cast("array<string>")).alias("stems")))


def model_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Save and reload a fitted text model and an image head; report whether
    scoring after the reload matches scoring before it."""
    from pyspark.ml import PipelineModel
    from pyspark.ml.classification import LogisticRegressionModel
    from opinio.plans.images import _score, fit_image_head
    rows = []
    data = cut_lineage(hashed_split(spark, root))
    text_model = _hashed_pipeline().fit(data.where(F.col("split") == "train"))
    path = new_output_path(spark, "roundtrip_text_model")
    text_model.write().save(path)
    reloaded = PipelineModel.load(path)
    from pyspark.ml.functions import vector_to_array

    def compare(name, before, after, key):
        b = before.select(key, vector_to_array("probability")[1].alias("p0"), F.col("prediction").alias("y0"))
        a = after.select(key, vector_to_array("probability")[1].alias("p1"), F.col("prediction").alias("y1"))
        j = b.join(a, key)
        return j.agg(F.lit(name).alias("model"), F.count(F.lit(1)).alias("rows"),
                     F.max(F.abs(F.col("p0") - F.col("p1"))).alias("max_abs_diff"),
                     F.bool_and(F.col("y0") == F.col("y1")).alias("predictions_equal"))

    rows.append(compare("hashed_naive_bayes", text_model.transform(data), reloaded.transform(data), "review_id"))
    head, emb = fit_image_head(spark, root)
    hpath = new_output_path(spark, "roundtrip_image_head")
    head.write().save(hpath)
    head2 = LogisticRegressionModel.load(hpath)
    rows.append(compare("image_head", head.transform(emb), head2.transform(emb), "image_id"))
    return rows[0].unionByName(rows[1])
