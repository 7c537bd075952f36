"""Image jobs: validated loading, channel statistics, normalization,
resizing and augmentation, training-set assembly, embedding heads, PNG
uploads and scoring."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinio.operators import evaluation as ev
from opinio.operators import imaging as ig
from opinio.operators import sampling as sp
from opinio.plans.labels import one_vs_rest
from opinio.session import cut_lineage, new_output_path
from opinio.sources.tables import read_table, write_table

SEED = 42
MODEL_SIZE = 96
EMBEDDING_DIM = 32
BACKBONE = "backbone-b1"
EPOCHS = (1, 2)


def _validated(spark, root):
    return ig.validate_images(read_table(spark, root, "image_samples"))


def valid_images(spark: SparkSession, root: str) -> DataFrame:
    return _validated(spark, root).where(F.col("reason").isNull()).drop("reason")


def read_labelled_images(spark: SparkSession, root: str) -> DataFrame:
    """Valid images with pixel values 0..255; invalid rows go to quarantine."""
    checked = _validated(spark, root)
    bad = checked.where(F.col("reason").isNotNull()).select("image_id", "split", "class_id", "reason")
    write_table(bad, new_output_path(spark, "labelled_images_quarantine"))
    good = checked.where(F.col("reason").isNull())
    return good.select("image_id", "split", "class_id", "height", "width", "channels",
                       ig.pixel_values("pixels").alias("values"))


def _train_stats(spark, root):
    return ig.channel_stats(valid_images(spark, root).where(F.col("split") == "train"))


def channel_stats(spark: SparkSession, root: str) -> DataFrame:
    return _train_stats(spark, root).select(F.col("channel").cast("int"), F.col("n").cast("long"), "mean", "std")


def normalize_images(spark: SparkSession, root: str) -> DataFrame:
    mean, std = ig.stats_tuple(_train_stats(spark, root))
    imgs = valid_images(spark, root)
    return imgs.select("image_id", ig.normalize_udf(mean, std)("pixels", "height", "width").alias("features"))


def denormalize_images(spark: SparkSession, root: str) -> DataFrame:
    mean, std = ig.stats_tuple(_train_stats(spark, root))
    imgs = valid_images(spark, root)
    norm = imgs.select("image_id", "height", "width",
                       ig.normalize_udf(mean, std)("pixels", "height", "width").alias("features"))
    return norm.select("image_id", ig.denormalize_udf(mean, std)("features", "height", "width").alias("values"))


def examples_per_class(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    train = read_table(spark, root, "image_samples", ["image_id", "split", "class_id"]).where(
        F.col("split") == "train")
    return ig.examples_per_class(train, "class_id", "image_id", n).select("class_id", "position", "image_id")


def prepare_images(spark: SparkSession, root: str, size: int = MODEL_SIZE) -> DataFrame:
    """Resize to 96x96, scale to [0, 1], channels first, normalize per channel."""
    mean, std = ig.stats_tuple(_train_stats(spark, root))
    imgs = valid_images(spark, root)
    return imgs.select("image_id", "split", one_vs_rest(imgs).alias("label"),
                       ig.normalize_udf(mean, std, size)("pixels", "height", "width").alias("features"))


def _augmented(spark, root, batches=None, epochs=EPOCHS, size=MODEL_SIZE):
    """Augmented training images per epoch, with their batch ids if ``batches`` has them."""
    mean, std = ig.stats_tuple(_train_stats(spark, root))
    train = valid_images(spark, root).where(F.col("split") == "train")
    per_epoch = train.withColumn("epoch", F.explode(F.array(*[F.lit(e) for e in epochs])))
    if batches is not None:
        # Joined while images are small, and never by a broadcast of them.
        per_epoch = per_epoch.hint("merge").join(batches, ["image_id", "epoch"])
    with_params = ig.augmentation_params(per_epoch, SEED)
    return with_params.withColumn(
        "features", ig.augment_udf(mean, std, size)("pixels", "height", "width", "params"))


def augment_images(spark: SparkSession, root: str) -> DataFrame:
    """One augmented variant per training image and epoch, with its parameters."""
    aug = _augmented(spark, root)
    return aug.select("image_id", F.col("epoch").cast("int"), "params", "features")


def build_image_training_set(spark: SparkSession, root: str, batch_size: int = 64) -> DataFrame:
    """Model-ready table: augmented training rows per epoch with reshuffled
    batch ids, and plain prepared test rows."""
    ids = valid_images(spark, root).where(F.col("split") == "train").select("image_id").distinct()
    batches = sp.assign_batches(ids, "image_id", batch_size, EPOCHS, shuffle=True, seed=SEED).drop("mode")
    aug = _augmented(spark, root, batches)
    train = aug.select("image_id", F.lit("train").alias("split"), F.col("epoch").cast("int"), "batch",
                       one_vs_rest(aug).alias("label"), "features")
    test = (prepare_images(spark, root).where(F.col("split") == "test")
            .select("image_id", "split", F.lit(None).cast("int").alias("epoch"),
                    F.lit(None).cast("int").alias("batch"), "label", "features"))
    return train.unionByName(test)


def embeddings(spark: SparkSession, root: str) -> DataFrame:
    """One usable backbone vector per image, joined to its split and class."""
    feats = read_table(spark, root, "image_features").where(F.col("backbone") == BACKBONE)
    ok = (F.size("features") == EMBEDDING_DIM) & ~F.exists("features", lambda x: F.isnan(x))
    # Rows equal in (backbone, image_id) are copies, so any one of them will do.
    one = feats.where(ok).groupBy("image_id").agg(F.min_by("features", "extracted_at").alias("features"))
    samples = read_table(spark, root, "image_samples", ["image_id", "split", "class_id"])
    return one.join(samples, "image_id")


def linear_head(emb: DataFrame) -> list:
    """w = mean embedding of class 0 minus mean of the other classes (training rows)."""
    train = emb.where((F.col("split") == "train") & F.col("class_id").isNotNull())
    pos = F.col("class_id") == 0
    agg = train.select(pos.alias("pos"), F.posexplode("features").alias("i", "x")).groupBy("i").agg(
        F.avg(F.when(F.col("pos"), F.col("x"))).alias("m1"), F.avg(F.when(~F.col("pos"), F.col("x"))).alias("m0"))
    # One row per embedding dimension: a bounded result.
    rows = sorted(agg.collect(), key=lambda r: r["i"])
    return [float((r["m1"] or 0.0) - (r["m0"] or 0.0)) for r in rows]


def batch_score_linear(spark: SparkSession, root: str) -> DataFrame:
    emb = embeddings(spark, root)
    w = linear_head(emb)
    z = F.aggregate(F.zip_with("features", F.array(*[F.lit(v) for v in w]), lambda x, c: x.cast("double") * c),
                    F.lit(0.0), lambda a, b: a + b)
    return (emb.select("image_id", z.alias("z"))
            .withColumn("probability", ev.sigmoid(F.col("z")))
            .withColumn("prediction", F.when(F.col("probability") > 0.5, 1).otherwise(0).cast("int")))


def _weighted(df: DataFrame) -> DataFrame:
    """weight = negatives / positives for positive rows, 1 otherwise."""
    counts = dict(df.groupBy("label").count().collect())
    pos_weight = counts.get(0, 0) / counts[1] if counts.get(1) else 1.0
    return df.withColumn("weight", F.when(F.col("label") == 1, F.lit(pos_weight)).otherwise(F.lit(1.0)))


def fit_image_head(spark: SparkSession, root: str):
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import array_to_vector
    emb = (embeddings(spark, root).where(F.col("class_id").isNotNull())
           .select("image_id", "split", one_vs_rest(F.col("class_id")).alias("label"),
                   array_to_vector(F.transform("features", lambda x: x.cast("double"))).alias("vec")))
    emb = cut_lineage(emb)
    train = _weighted(emb.where(F.col("split") == "train"))
    model = LogisticRegression(featuresCol="vec", labelCol="label", weightCol="weight",
                               maxIter=200, regParam=1e-4).fit(train)
    return model, emb


def _score(model, df):
    out = model.transform(df).withColumn("probability", vector_to_array("probability")[1])
    return out.withColumn("prediction", F.when(F.col("probability") > 0.5, 1).otherwise(0).cast("int"))


def train_image_head(spark: SparkSession, root: str) -> DataFrame:
    """Class-weighted linear head for class 0 versus the rest on embeddings.

    Saves the head and writes the run's metric history (one epoch).
    """
    model, emb = fit_image_head(spark, root)
    model.write().save(new_output_path(spark, "image_head_model"))
    scored = _score(model, emb)
    from opinio.plans.training import epoch_metrics, store_history
    hist_in = scored.select(F.lit("image-head").alias("run"), F.lit(1).alias("epoch"), "split", "label",
                            "prediction", vector_to_array("rawPrediction")[1].alias("z"))
    store_history(spark, epoch_metrics(hist_in))
    return scored.where(F.col("split") == "test").select("image_id", "label", "probability", "prediction")


def decode_files(files: DataFrame) -> DataFrame:
    """``files`` with the pixels of complete PNGs in place of their content; the others go to a quarantine table."""
    spark, rest = files.sparkSession, [c for c in files.columns if c != "content"]
    decoded = cut_lineage(files.select(*rest, ig.decode_png("content").alias("d")))
    bad = decoded.where(F.col("d.error").isNotNull()).select("path", F.col("d.error").alias("reason"))
    write_table(bad, new_output_path(spark, "image_files_quarantine"))
    return decoded.where(F.col("d.error").isNull()).select(
        *rest, F.col("d.height").alias("height"), F.col("d.width").alias("width"),
        F.lit(3).alias("channels"), F.col("d.values").alias("values"))


def read_image_files(spark: SparkSession, root: str) -> DataFrame:
    """Decode uploaded PNG files to RGB rows; other files go to quarantine."""
    return decode_files(read_table(spark, root, "uploaded_images", ["path", "content"]))


def fit_pixel_model(spark: SparkSession, root: str):
    """A class-weighted linear model for class 0 on labelled training images, and the function that prepares images for it."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import array_to_vector
    mean, std = ig.stats_tuple(_train_stats(spark, root))
    featurize = ig.pooled_features(mean, std)
    prepare = lambda pixels: array_to_vector(featurize(pixels, "height", "width")).alias("vec")
    imgs = valid_images(spark, root).where(F.col("split") == "train")
    train = _weighted(imgs.select(one_vs_rest(imgs).alias("label"), prepare("pixels")))
    return LogisticRegression(featuresCol="vec", labelCol="label", weightCol="weight",
                              maxIter=200, regParam=1e-3).fit(cut_lineage(train)), prepare


def _confidence():
    return 100 * F.greatest(F.col("probability"), 1 - F.col("probability"))


def score_uploaded_images(spark: SparkSession, root: str) -> DataFrame:
    """Decode uploads, prepare them like the training images (resize, pool,
    normalize), score with a class-weighted linear model trained on the
    labelled images, and report label and confidence."""
    model, prepare = fit_pixel_model(spark, root)
    scored = _score(model, read_image_files(spark, root).select("path", prepare("values")))
    decided = (scored.withColumn("label", F.when(F.col("prediction") == 1, "Airplane").otherwise("Not Airplane"))
               .withColumn("confidence", _confidence()))
    return decided.select("path", "label", "confidence", "probability", "prediction")


def evaluate_uploaded_images(spark: SparkSession, root: str) -> DataFrame:
    """Score uploaded files of known class with a saved and reloaded model.

    The confusion matrix and the classification report are written beside it.
    """
    from pyspark.ml.classification import LogisticRegressionModel
    model, prepare = fit_pixel_model(spark, root)
    path = new_output_path(spark, "upload_model")
    model.write().save(path)
    files = decode_files(read_table(spark, root, "labelled_uploads", ["path", "content", "class_id"])).where("class_id is not null")
    scored = _score(LogisticRegressionModel.load(path), files.select("path", one_vs_rest(files).alias("label"), prepare("values")))
    scored = cut_lineage(scored.select("path", "label", "prediction", "probability", _confidence().alias("confidence")))
    write_table(ev.confusion_matrix(scored), new_output_path(spark, "upload_confusion"))
    write_table(ev.classification_report(scored), new_output_path(spark, "upload_report"))
    return scored


# --- reference SQL (DuckDB, tables as views under their names) --------------

EXAMPLES_PER_CLASS_SQL = (
    "SELECT class_id, CAST(row_number() OVER (PARTITION BY class_id ORDER BY image_id) AS INTEGER) AS position, "
    "image_id FROM image_samples WHERE split = 'train' QUALIFY position <= 5")
