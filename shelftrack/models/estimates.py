"""Estimate sold counts and fair prices with ridge regression on log-transformed targets."""

from collections.abc import Callable
from functools import partial

from pyspark.ml.feature import CountVectorizer, HashingTF
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftrack.functions.numbers import zero_if_null
from shelftrack.functions.text import tokenize_title
from shelftrack.models.evaluation import is_test_row, report_quality
from shelftrack.sources.scratch import materialize, materialize_measured

_RIDGE_PENALTY = 3.0
# The refit clips labels to within this log distance of the initial prediction, so that outliers
# such as bait prices and stray zeros do not skew the estimates.
_OUTLIER_DISTANCE = 0.8
# Partial sums merge in nondeterministic order; rounding makes the results reproducible.
_DECIMALS = 6
_BUCKETS_PER_PRODUCT, _MAX_BUCKETS = 16, 2**22
_ROWS_PER_TASK = 500_000
_ITERATIONS = 40
_MAX_LOG = 44.0
# Cap the number of coefficients, since the solver collects a value for each on every iteration.
_SOLVER_WEIGHTS = 2**17
_TURNS, _STEPS_PER_TURN = 2, 2
_FIXED_POINT_SCALE = 10**9

_Predictor = Callable[[DataFrame], DataFrame]


def _with_split(catalog: DataFrame, target: str, label: Column) -> DataFrame:
    """Add ``split`` (train, test or missing), and ``label`` where the target is positive."""
    has_target = zero_if_null(target) > 0
    split = (
        F.when(~has_target, "missing")
        .when(is_test_row("id"), "test")
        .otherwise("train")
    )
    return catalog.withColumns({"split": split, "label": F.when(has_target, label)})


def _clamp(value: Column, limit: float) -> Column:
    return F.least(F.greatest(value, F.lit(-limit)), F.lit(limit))


def _split_rare_features(rows: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Keep the most frequent binary ``features`` and move the rest to a table keyed by ``row``.

    ``lone`` flags rare features that occur in only one training row. The rare feature table is None
    if all training features fit within the solver's limit.
    """
    active_indices = F.unwrap_udt("features")["indices"].cast("array<string>")
    indexed = rows.withColumns(
        {"row": F.monotonically_increasing_id(), "used": active_indices}
    )
    rows = materialize_measured(indexed.drop("features"))
    occurrences = rows.select("row", "split", F.explode("used").alias("feature"))
    counts = occurrences.filter(F.col("split") == "train").groupBy("feature").count()
    common = materialize(
        counts.orderBy(F.desc("count"), "feature").limit(_SOLVER_WEIGHTS)
    )
    if not (vocab_size := common.count()):
        return rows, None
    vectorizer = CountVectorizer(
        inputCol="used", outputCol="features", vocabSize=vocab_size
    )
    rows = (
        vectorizer.fit(common.select(F.array("feature").alias("used")))
        .transform(rows)
        .drop("used")
    )
    if vocab_size < _SOLVER_WEIGHTS:
        return rows, None
    rare_counts = counts.join(F.broadcast(common), "feature", "anti")
    rare = occurrences.join(F.broadcast(common), "feature", "anti").join(
        rare_counts, "feature"
    )
    is_singleton = (F.col("count") == 1).alias("lone")
    return rows, materialize_measured(rare.select("row", "feature", is_singleton))


def _deterministic_sum(value: Column) -> Column:
    """Sum in fixed point, so the result is independent of row order."""
    scaled = F.floor(value * _FIXED_POINT_SCALE + 0.5).cast("decimal(20,0)")
    return F.sum(scaled).cast("double") / _FIXED_POINT_SCALE


def _fit_alternating(
    solve: Callable[..., _Predictor], rare: DataFrame, train: DataFrame
) -> _Predictor:
    """Alternately fit the common and ``rare`` features to each other's residuals (backfitting).

    Rare feature weights stay in a DataFrame. Singleton features absorb a known fraction of their
    row's residual, so they only reduce its sample weight (``trust``) and are solved last. The other
    rare features are updated simultaneously, so each row's residual is split among them.
    """
    label = F.col("label")
    prediction = F.col("prediction")
    offset = zero_if_null("offset")
    sample_weight = F.col("trust")
    is_singleton = F.col("lone")
    residual = label - offset - prediction
    # The solver divides its penalty by the label stddev and multiplies it by the row count.
    penalty = _RIDGE_PENALTY / (
        round(train.agg(F.stddev_pop(label)).first()[0], _DECIMALS) or 1
    )

    def fit_common_features(rows: DataFrame) -> _Predictor:
        rows = rows.withColumn("label", label - offset)
        total_weight, label_sum, label_sq_sum = rows.agg(
            *[_deterministic_sum(sample_weight * label**power) for power in range(3)]
        ).first()
        stddev = (
            max(label_sq_sum / total_weight - (label_sum / total_weight) ** 2, 0) ** 0.5
        )
        return solve(rows, weightCol="trust", regParam=penalty * stddev / total_weight)

    def compute_offsets(rare_weights: DataFrame) -> DataFrame:
        return rare_weights.groupBy("row").agg(
            _deterministic_sum(F.col("weight")).alias("offset")
        )

    def update_rare_weights(rare_weights: DataFrame, fitted: DataFrame) -> DataFrame:
        curvature = _deterministic_sum(sample_weight * F.col("shares"))
        numerator = (
            _deterministic_sum(sample_weight * residual) + F.first("weight") * curvature
        )
        occurrences = rare_weights.join(compute_offsets(rare_weights), "row").join(
            fitted, "row"
        )
        new_weights = occurrences.groupBy("feature").agg(
            (numerator / (curvature + penalty)).alias("weight")
        )
        return materialize_measured(
            rare_weights.drop("weight").join(new_weights, "feature")
        )

    row_stats = rare.groupBy("row").agg(
        (penalty / (penalty + F.count_if(is_singleton))).alias("trust"),
        F.count_if(~is_singleton).alias("shares"),
    )
    train = train.select("row", "id", "label", "features").join(
        row_stats, "row", "left"
    )
    train = materialize_measured(train.fillna({"trust": 1.0}))
    rare_weights = rare.filter(~is_singleton).withColumn("weight", F.lit(0.0))
    train_with_offsets = train.withColumn("offset", F.lit(0.0))
    for _ in range(_TURNS):
        predict = fit_common_features(train_with_offsets)
        if rare_weights.isEmpty():
            break
        fitted = materialize_measured(
            predict(train.filter(F.col("shares") > 0)).drop("features")
        )
        for _ in range(_STEPS_PER_TURN):
            rare_weights = update_rare_weights(rare_weights, fitted)
        train_with_offsets = materialize_measured(
            train.join(compute_offsets(rare_weights), "row", "left")
        )

    scaled_residuals = predict(train_with_offsets).select(
        "row", (sample_weight * residual / penalty).alias("weight")
    )
    singleton_weights = (
        rare.filter(is_singleton)
        .join(scaled_residuals, "row")
        .select("feature", "weight")
    )
    rare_weights = rare_weights.unionByName(
        rare.filter(is_singleton).join(singleton_weights, "feature")
    )
    offsets = materialize_measured(compute_offsets(rare_weights))

    def predict_with_offsets(rows: DataFrame) -> DataFrame:
        predictions = predict(rows).join(offsets, "row", "left")
        return predictions.withColumn("prediction", prediction + offset).drop("offset")

    return predict_with_offsets


def _with_estimate(
    rows: DataFrame, solver: str, rare: DataFrame | None = None
) -> DataFrame:
    """Fit ``label`` on the training rows' ``features`` and add the prediction as ``estimate``.

    The estimate is null without training rows. ``rare`` holds extra binary features per ``row``.
    """
    train = rows.filter(F.col("split") == "train")
    n_train = train.count()
    if not n_train:
        return rows.withColumn("estimate", F.lit(None).cast("double"))
    ridge = LinearRegression(
        solver=solver,
        maxIter=_ITERATIONS,
        regParam=_RIDGE_PENALTY / n_train,
        standardization=False,
    )

    def fit_ridge(labelled: DataFrame, **params) -> _Predictor:
        # Fix the row order so the optimisation path does not depend on the input partitioning.
        ordered = labelled.repartition(
            1 + n_train // _ROWS_PER_TASK, "id"
        ).sortWithinPartitions("id")
        return ridge.copy().setParams(**params).fit(ordered).transform

    fit = fit_ridge if rare is None else partial(_fit_alternating, fit_ridge, rare)
    prediction = F.col("prediction")
    clipped_label = prediction + _clamp(F.col("label") - prediction, _OUTLIER_DISTANCE)
    predict = fit(
        fit(train)(train).withColumn("label", clipped_label).drop("prediction")
    )
    estimate = F.round(_clamp(prediction, _MAX_LOG), _DECIMALS)
    return predict(rows).withColumn("estimate", estimate)


def _compute_test_error(predictions: DataFrame) -> DataFrame:
    error = F.avg(F.abs(F.col("estimate") - F.col("label"))).alias(
        "mean_absolute_log_error"
    )
    return predictions.filter(F.col("split") == "test").agg(
        F.count("*").alias("test_rows"), error
    )


def sold_count_estimate(catalog: DataFrame, out_dir: str) -> DataFrame:
    """Predict ``estimated_sold`` per product and write the test error to ``<out_dir>/quality``.

    Review counts correlate strongly with sales. For products without reviews, price is the main
    predictor, so it gets a separate slope.
    """

    def log1p_if_positive(name: str) -> Column:
        return F.when(F.col(name) > 0, F.log1p(name))

    log_reviews = log1p_if_positive("review_count")
    log_price = F.coalesce(
        log1p_if_positive("price"), log1p_if_positive("original_price")
    )
    signals = [
        log_reviews,
        log_price,
        F.when(log_reviews.isNull(), log_price),
        log1p_if_positive("review_score"),
    ]
    features = [
        feature
        for signal in signals
        for feature in (zero_if_null(signal), signal.isNull().cast("double"))
    ]
    rows = _with_split(catalog, "sold_count", F.log1p("sold_count")).select(
        "id", "split", "label", array_to_vector(F.array(*features)).alias("features")
    )
    predictions = _with_estimate(materialize(rows), solver="normal")
    report_quality("sold counts", _compute_test_error(predictions), out_dir)
    estimated_sold = F.expm1(
        F.when(F.col("estimate") < 0, 0).otherwise(F.col("estimate"))
    )
    return predictions.select("id", "split", estimated_sold.alias("estimated_sold"))


def fair_price_estimate(catalog: DataFrame, out_dir: str) -> DataFrame:
    """Predict each product's ``fair_price`` from tags and title tokens, and add ``price_ratio``.

    Tokens are hashed into sparse vectors. The number of weights collected to the driver is bounded
    regardless of vocabulary size. The test error is written to ``<out_dir>/quality``.
    """
    tags = [
        F.concat_ws("", F.lit(f"{name}:"), name)
        for name in ("source", "brand", "category")
    ]
    terms = F.array_union(tokenize_title("name"), F.array(*tags)).alias("terms")
    labelled = _with_split(catalog, "price", F.log("price"))
    rows = materialize(labelled.select("id", "price", "split", "label", terms))
    n_buckets = min(_MAX_BUCKETS, _BUCKETS_PER_PRODUCT << rows.count().bit_length())
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=n_buckets, binary=True
    )
    rows = hashing_tf.transform(rows).drop("terms")
    rare = None
    if n_buckets > _SOLVER_WEIGHTS:
        rows, rare = _split_rare_features(rows)
    predictions = _with_estimate(rows, "l-bfgs", rare)
    report_quality("fair prices", _compute_test_error(predictions), out_dir)

    fair_price = F.exp("estimate")
    price_ratio = F.when(F.col("split") != "missing", F.col("price") / fair_price)
    return predictions.select(
        "id", "split", fair_price.alias("fair_price"), price_ratio.alias("price_ratio")
    )
