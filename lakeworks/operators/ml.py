"""Feature assembly, exact stratified splits, repeatable sampling, the random
forest pipeline and classification metrics."""

from __future__ import annotations

from fractions import Fraction

from pyspark.errors import AnalysisException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeworks.functions.scalar import keyed_uniform
from lakeworks.operators.windows import row_index

PARTITION_ROWS = 100_000  # training rows in each partition, about


def assemble_features(df: DataFrame, features: list[str], out: str = "features", fill: float | None = 0.0) -> DataFrame:
    """Pack feature columns into one vector column; NULL features become ``fill``."""
    base = df.na.fill(fill, subset=features) if fill is not None else df
    return VectorAssembler(inputCols=features, outputCol=out, handleInvalid="keep").transform(base)


def stratified_split(
    df: DataFrame,
    label: str,
    keys: list[str],
    test: float = 0.2,
    seed: str = "42",
    salt: str = "split",
    name: str = "split",
) -> DataFrame:
    """Disjoint train/test split with exact per-label test quotas.

    The test set holds ``ceil(test * N)`` rows.  Each label gets
    ``floor(test * n_c)`` places; the remaining places go one each to the
    labels with the largest remainders, ties by the smaller label.  All of it
    is integer arithmetic on the rational ``test``, so no rounding error can
    move a row.  Within a label the test rows are those with the smallest keyed
    draw ``u(seed | salt | keys)``, ties by the keys; the rank within a label is
    computed by the distributed :func:`row_index`, so no task sorts a whole
    class.
    """
    frac = Fraction(test).limit_denominator(1_000_000)
    p, q = frac.numerator, frac.denominator
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    n_total = F.sum("_n").over(Window.partitionBy())
    target = F.floor((n_total * p + (q - 1)) / q)
    quota = counts.select(
        label,
        F.floor(F.col("_n") * p / q).alias("_base"),
        ((F.col("_n") * p) % q).alias("_rem"),
        target.alias("_target"),
    )
    spare = F.col("_target") - F.sum("_base").over(Window.partitionBy())
    order = Window.orderBy(F.col("_rem").desc(), F.col(label).asc())
    quota = quota.withColumn("_extra", F.when(F.row_number().over(order) <= spare, 1).otherwise(0)).select(
        label, (F.col("_base") + F.col("_extra")).alias("_quota")
    )
    drawn = df.withColumn("_u", keyed_uniform(seed, salt, *[F.col(k) for k in keys]))
    ranked = row_index(drawn, ["_u", *keys], partition_by=[label], name="_rank")
    out = ranked.join(quota, on=label, how="inner")
    return out.withColumn(name, F.when(F.col("_rank") < F.col("_quota"), "test").otherwise("train")).drop(
        "_u", "_rank", "_quota"
    )


def sample_with_replacement(
    spark: SparkSession, candidates: DataFrame, order_by: list[str], n: int, batches: int, seed: str = "42"
) -> DataFrame:
    """Draw ``n`` rows per batch with replacement, repeatably.

    Candidates are numbered 0..N-1 in ``order_by`` order (distributed
    :func:`row_index`); slot ``s`` of batch ``b`` takes index
    ``floor(u(seed|b|s) * N)``.  The slots are generated with ``spark.range``
    and equi-joined to the numbered candidates, so nothing is collected.
    """
    numbered = row_index(candidates, order_by, name="_idx")
    n_rows = numbered.agg(F.count(F.lit(1))).scalar()
    slots = spark.range(n * batches).select(
        (F.col("id") / n).cast("int").alias("batch"), (F.col("id") % n).cast("int").alias("slot")
    )
    slots = slots.withColumn("_idx", F.floor(keyed_uniform(seed, F.col("batch"), F.col("slot")) * n_rows).cast("long"))
    return slots.join(numbered, on="_idx", how="inner").drop("_idx")


def random_vectors(spark: SparkSession, n: int, dim: int = 100, dist: str = "uniform", seed: str = "42") -> DataFrame:
    """``n`` repeatable latent vectors of length ``dim`` (``vector_id``, ``vector``).

    Each element is a keyed uniform draw, scaled to [-1, 1) for ``uniform`` or
    passed through Box-Muller for ``normal``.
    """
    ids = spark.range(n).withColumnRenamed("id", "vector_id")
    idx = F.sequence(F.lit(0), F.lit(dim - 1))

    def draw(salt: str, i: Column) -> Column:
        return keyed_uniform(seed, salt, F.col("vector_id"), i)

    if dist == "uniform":
        vec = F.transform(idx, lambda i: draw("u", i) * 2.0 - 1.0)
    elif dist == "normal":
        vec = F.transform(
            idx,
            lambda i: F.sqrt(-2.0 * F.log(1.0 - draw("n1", i))) * F.cos(2.0 * 3.141592653589793 * draw("n2", i)),
        )
    else:
        raise ValueError(f"unknown distribution {dist!r}")
    return ids.select("vector_id", vec.cast("array<float>").alias("vector"))


def forest_pipeline(
    features: list[str],
    label: str,
    num_trees: int = 100,
    max_depth: int = 10,
    min_per_leaf: int = 1,
    seed: int = 42,
) -> Pipeline:
    """Vector assembly plus a random forest classifier (square-root feature subsets).

    Node statistics get 1 GB per executor and node ids are cached between
    levels, so deep trees take fewer passes over the training data.
    """
    assembler = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep")
    forest = RandomForestClassifier(
        featuresCol="features",
        labelCol=label,
        numTrees=num_trees,
        maxDepth=max_depth,
        minInstancesPerNode=min_per_leaf,
        featureSubsetStrategy="sqrt",
        seed=seed,
        maxMemoryInMB=1024,
        cacheNodeIds=True,
    )
    return Pipeline(stages=[assembler, forest])


def train_forest(df: DataFrame, features: list[str], label: str, **params) -> PipelineModel:
    """Fit the forest pipeline; NULL features are treated as 0."""
    return forest_pipeline(features, label, **params).fit(df.na.fill(0.0, subset=features))


def few_partitions(df: DataFrame, key: str, rows: int = PARTITION_ROWS) -> DataFrame:
    """``df`` in as few partitions as its size needs, each in order of the unique ``key``.

    In each step of a forest every partition sends figures of all nodes, however few rows it has.
    """
    return df.repartition(-(-df.count() // rows) or 1, key).sortWithinPartitions(key)


def tune_forest(
    df: DataFrame, features: list[str], label: str, keys: list[str], trees: tuple[int, ...], depths: tuple[int, ...], folds: int = 3
) -> tuple[PipelineModel, dict[tuple[int, int], float]]:
    """Cross-validate a forest for each number of trees and depth, and train the most accurate setting on all rows.

    Returns that model and the mean accuracy per setting.  Rows are dealt to folds in turn,
    in the order of a keyed draw, so folds differ by one row at most.
    """
    drawn = row_index(df.na.fill(0.0, subset=features).withColumn("_u", keyed_uniform("fold", *[F.col(k) for k in keys])), ["_u", *keys], name="_row")
    rows = few_partitions(drawn, "_row").withColumn("_fold", (F.col("_row") % folds).cast("int"))
    pipeline = forest_pipeline(features, label)
    forest = pipeline.getStages()[-1]
    grid = [{forest.numTrees: n, forest.maxDepth: depth} for n in trees for depth in depths]
    search = CrossValidator(
        estimator=pipeline,
        estimatorParamMaps=grid,
        evaluator=MulticlassClassificationEvaluator(labelCol=label, metricName="accuracy"),
        numFolds=folds,
        foldCol="_fold",
        parallelism=len(grid),
    )
    found = search.fit(rows)
    return found.bestModel, dict(zip([(n, depth) for n in trees for depth in depths], map(float, found.avgMetrics), strict=True))


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def model_exists(spark: SparkSession, path: str) -> bool:
    """Whether a model was saved at ``path``; any failure but a missing path is raised."""
    try:
        spark.read.text(f"{path}/metadata")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def predict(model: PipelineModel, df: DataFrame, features: list[str]) -> DataFrame:
    """Predicted class (``prediction`` int) and its probability (``probability`` double)."""
    scored = model.transform(df.na.fill(0.0, subset=features))
    probs = vector_to_array(F.col("probability"))
    pred = F.col("prediction").cast("int")
    return scored.withColumn("probability", F.element_at(probs, pred + 1)).withColumn("prediction", pred)


def confusion_matrix(df: DataFrame, label: str, prediction: str, classes: list[int]) -> DataFrame:
    """Count per (label, prediction) over the full class grid, zeros included.

    The data is reduced by one partially aggregated ``groupBy``; the grid is
    generated from the class list (|classes|^2 rows) and left-joined to it.
    """
    counts = df.groupBy(label, prediction).agg(F.count(F.lit(1)).alias("n"))
    spark = df.sparkSession
    lit_classes = F.array(*[F.lit(int(c)) for c in classes])
    grid = (
        spark.range(1)
        .select(F.explode(lit_classes).alias(label))
        .select(label, F.explode(lit_classes).alias(prediction))
    )
    return (
        grid.join(counts, on=[label, prediction], how="left")
        .select(F.col(label).cast("int"), F.col(prediction).cast("int"), F.coalesce("n", F.lit(0)).cast("long").alias("n"))
    )


def _per_class(cm: DataFrame, label: str, prediction: str) -> DataFrame:
    support = cm.groupBy(label).agg(F.sum("n").alias("support"))
    predicted = cm.groupBy(F.col(prediction).alias(label)).agg(F.sum("n").alias("predicted"))
    correct = cm.where(F.col(label) == F.col(prediction)).select(label, F.col("n").alias("correct"))
    return support.join(predicted, label, "full").join(correct, label, "full").select(
        label,
        F.coalesce("support", F.lit(0)).alias("support"),
        F.coalesce("predicted", F.lit(0)).alias("predicted"),
        F.coalesce("correct", F.lit(0)).alias("correct"),
    )


def _zero_div(a: Column, b: Column) -> Column:
    return F.when(b == 0, F.lit(0.0)).otherwise(a.cast("double") / b.cast("double"))


def score_summary(df: DataFrame, label: str, prediction: str, classes: list[int]) -> DataFrame:
    """Accuracy and support-weighted precision (a class never predicted has precision 0)."""
    cm = confusion_matrix(df, label, prediction, classes)
    per = _per_class(cm, label, prediction).withColumn("precision", _zero_div(F.col("correct"), F.col("predicted")))
    total = F.sum("support")
    return per.agg(
        F.when(total == 0, F.lit(None)).otherwise(F.sum("correct") / total).cast("double").alias("accuracy"),
        F.when(total == 0, F.lit(None)).otherwise(F.sum(F.col("precision") * F.col("support")) / total)
        .cast("double")
        .alias("weighted_precision"),
    )


def classification_report(df: DataFrame, label: str, prediction: str, classes: list[int]) -> DataFrame:
    """Precision, recall, F1 and support per class, then macro and weighted averages; 0/0 is 0."""
    cm = confusion_matrix(df, label, prediction, classes)
    per = _per_class(cm, label, prediction)
    p = _zero_div(F.col("correct"), F.col("predicted"))
    r = _zero_div(F.col("correct"), F.col("support"))
    per = per.select(
        F.col(label).cast("string").alias("class"),
        p.alias("precision"),
        r.alias("recall"),
        F.col("support").cast("long").alias("support"),
    ).withColumn("f1", _zero_div(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))
    n = F.sum("support")
    macro = per.agg(
        F.lit("macro avg").alias("class"),
        F.avg("precision").alias("precision"),
        F.avg("recall").alias("recall"),
        F.avg("f1").alias("f1"),
        n.cast("long").alias("support"),
    )
    weighted = per.agg(
        F.lit("weighted avg").alias("class"),
        _zero_div(F.sum(F.col("precision") * F.col("support")), n).alias("precision"),
        _zero_div(F.sum(F.col("recall") * F.col("support")), n).alias("recall"),
        _zero_div(F.sum(F.col("f1") * F.col("support")), n).alias("f1"),
        n.cast("long").alias("support"),
    )
    cols = ["class", "precision", "recall", "f1", "support"]
    return per.select(*cols).unionByName(macro.select(*cols)).unionByName(weighted.select(*cols))


def binary_log_loss(df: DataFrame, label: str, p: str, by: list[str], eps: float = 1e-7) -> DataFrame:
    """Mean binary cross-entropy per group, with ``p`` clipped to [eps, 1 - eps]."""
    clipped = F.least(F.greatest(F.col(p), F.lit(eps)), F.lit(1.0 - eps))
    y = F.col(label).cast("double")
    loss = -(y * F.log(clipped) + (1.0 - y) * F.log(1.0 - clipped))
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("n_images"), F.avg(loss).alias("log_loss"))


def batch_infer(
    df: DataFrame,
    col: str,
    make_predict_fn,
    return_type,
    input_shape: list[int],
    out: str = "prediction",
    batch_size: int = 64,
) -> DataFrame:
    """Apply a caller-supplied model to a tensor column in Arrow batches.

    ``make_predict_fn`` runs once per Python worker and returns a function
    from a ``(batch, *input_shape)`` NumPy array to a batch of outputs (see
    ``pyspark.ml.functions.predict_batch_udf``).  Latent vectors to images,
    or images to scores, depending on the model.  The function must be
    importable on the workers or be a closure (closures are shipped by value).
    """
    from pyspark.ml.functions import predict_batch_udf

    from lakeworks.session import ship_package

    ship_package(df.sparkSession)
    infer = predict_batch_udf(
        make_predict_fn, return_type=return_type, batch_size=batch_size, input_tensor_shapes=[input_shape]
    )
    return df.withColumn(out, infer(F.col(col)))
