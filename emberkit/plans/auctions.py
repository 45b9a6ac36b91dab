"""Jobs over ``auctions``: classify competitive auctions and regress closing on opening price."""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, row_number, var_samp, when

from emberkit.functions.numbers import is_finite
from emberkit.operators.learning.encoding import (
    dense_features,
    encode,
    fit_features,
    level_rates,
    merge_levels,
)
from emberkit.operators.learning.evaluation import compare_classifiers
from emberkit.operators.learning.logistic import LogisticModel, fit_logistic_models
from emberkit.operators.learning.regression import fit_line_by_descent
from emberkit.operators.learning.selection import chi2_scores
from emberkit.operators.learning.splits import ordered_split
from emberkit.runtime import materialize, create_local_df, run_concurrently
from emberkit.sources.outputs import Output
from emberkit.sources.tables import read_table

NUMERIC_COLUMNS = ("seller_rating", "duration", "close_price", "open_price")
CATEGORICAL_COLUMNS = ("category", "currency", "end_day")
TRAIN_FRACTION = Fraction(3, 5)
MODELS = ("all", "single", "reduced")

# Levels with a similar rate of competitive auctions, keyed by the merged level name.
LEVEL_GROUPS = {
    "category": {
        "Category1": [
            "Antique/Art/Craft",
            "Business/Industrial",
            "Collectibles",
            "Computer",
        ],
        "Category2": ["Automotive", "Books", "Coins/Stamps", "Jewelry", "Toys/Hobbies"],
        "Category3": ["Music/Movie/Game"],
        "Category4": ["Pottery/Glass"],
        "Category5": ["Clothing/Accessories"],
        "Category6": ["Electronics", "Home/Garden", "SportingGoods"],
        "Category7": ["EverythingElse", "Health/Beauty"],
        "Category8": ["Photography"],
    },
    "currency": {"Currency1": ["EUR", "US"], "Currency2": ["GBP"]},
    "end_day": {
        "Day1": ["Mon", "Tue", "Thu"],
        "Day2": ["Sat"],
        "Day3": ["Sun"],
        "Day4": ["Wed", "Fri"],
    },
}


def _rejection_reason() -> Column:
    """Return the reason an auction fails validation, or null if it is valid."""
    has_valid_label = coalesce(col("competitive").isin(0, 1), lit(False))
    numeric_errors = [
        when(~is_finite(column), f"bad_{column}") for column in NUMERIC_COLUMNS
    ]
    return coalesce(when(~has_valid_label, "bad_label"), *numeric_errors)


def _get_invalid_auctions(auctions: DataFrame) -> DataFrame:
    return auctions.withColumn("reason", _rejection_reason()).dropna(subset="reason")


def _split_valid_auctions(auctions: DataFrame) -> DataFrame:
    return ordered_split(
        auctions.filter(_rejection_reason().isNull()), ["auction_no"], TRAIN_FRACTION
    )


@dataclass(frozen=True)
class EncodedAuctions:
    """Valid auctions encoded as sparse features, with the feature index fitted on training rows."""

    rows: DataFrame
    features: DataFrame
    width: int

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(col("split") == "train")

    @property
    def validation(self) -> DataFrame:
        return self.rows.filter(col("split") == "validation")


def encode_auctions(auctions: DataFrame) -> EncodedAuctions:
    """Validate, split and encode auctions; levels are fitted on the training rows only."""
    merged = merge_levels(_split_valid_auctions(auctions), LEVEL_GROUPS)
    features = fit_features(
        merged.filter(col("split") == "train"), NUMERIC_COLUMNS, CATEGORICAL_COLUMNS
    )
    encoded_df = encode(merged, features, NUMERIC_COLUMNS, CATEGORICAL_COLUMNS).select(
        "auction_no",
        "split",
        col("competitive").alias("label"),
        "indices",
        "values",
        "active",
    )
    materialized_df, num_features = run_concurrently(
        auctions.sparkSession, lambda: materialize(encoded_df), features.count
    )
    return EncodedAuctions(materialized_df, features, num_features)


def _feature_subsets(
    encoded: EncodedAuctions, scores: DataFrame
) -> dict[str, list[int]]:
    significant_indices = sorted(
        index for (index,) in scores.filter("significant").select("index").collect()
    )
    subsets = (
        list(range(encoded.width)),
        [NUMERIC_COLUMNS.index("open_price")],
        significant_indices,
    )
    return dict(zip(MODELS, subsets))


def _weights(
    encoded: EncodedAuctions,
    models: dict[str, LogisticModel],
    subsets: dict[str, list[int]],
) -> DataFrame:
    """Return ``(model, feature, weight, place)`` rows, including each model's intercept."""
    rows = [
        (name, i, model.weights[i])
        for name, model in models.items()
        for i in subsets[name]
    ]
    rows += [(name, None, model.intercept) for name, model in models.items()]
    weights = create_local_df(
        encoded.rows.sparkSession, rows, "model string, index int, weight double"
    )
    is_feature = col("index").isNotNull()
    rank_window = Window.partitionBy("model", is_feature).orderBy(
        F.abs("weight").desc(), "feature"
    )
    return weights.join(encoded.features, "index", "left").select(
        "model",
        coalesce("feature", lit("intercept")).alias("feature"),
        "weight",
        when(is_feature, row_number().over(rank_window)).alias("place"),
    )


def run_auction_models(auctions: DataFrame, output: Output) -> DataFrame:
    """Fit and compare the three models, and report their weights and the significant predictors."""
    spark = auctions.sparkSession
    encoded = encode_auctions(auctions)
    scores, (variance,), _ = run_concurrently(
        spark,
        lambda: materialize(chi2_scores(encoded.train, encoded.features)),
        encoded.rows.agg(var_samp("label")).first,
        lambda: output.quarantine("auctions", _get_invalid_auctions(auctions)),
    )
    subsets = _feature_subsets(encoded, scores)
    models = fit_logistic_models(encoded.train, encoded.width, subsets)

    predictions = {name: model.predicts_one() for name, model in models.items()}
    feature_counts = [
        when(col("model") == name, len(indices)) for name, indices in subsets.items()
    ]
    predicted_positive_rate = (col("tp") + col("fp")) / col("cases")
    comparison = compare_classifiers(encoded.validation, predictions).select(
        "model",
        coalesce(*feature_counts).alias("features"),
        col("cases").alias("validation_rows"),
        *["tp", "fn", "fp", "tn", "accuracy"],
        lit(variance).cast("double").alias("expected_variance"),
        (predicted_positive_rate * (1 - predicted_positive_rate)).alias(
            "observed_variance"
        ),
    )
    comparison, *_ = run_concurrently(
        spark,
        lambda: output.table("models", comparison),
        lambda: output.report("weights", _weights(encoded, models, subsets)),
        lambda: output.report(
            "significant_predictors", scores.filter("significant").drop("index")
        ),
    )
    output.report("models", comparison)
    return comparison


def auction_model_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare the full, single-predictor and reduced logistic models on the validation set."""
    return run_auction_models(
        read_table(spark, data_dir, "auctions"), Output(spark, out_dir)
    )


def auction_ordered_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split valid auctions 60/40 in file order and quarantine invalid ones with a reason."""
    auctions = read_table(spark, data_dir, "auctions")
    output = Output(spark, out_dir)
    split_df = _split_valid_auctions(auctions)
    run_concurrently(
        spark,
        lambda: output.table("train", split_df.filter(col("split") == "train")),
        lambda: output.table(
            "validation", split_df.filter(col("split") == "validation")
        ),
        lambda: output.quarantine("auctions", _get_invalid_auctions(auctions)),
    )
    return split_df.select("auction_no", "position", "split")


def auction_level_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate of competitive training auctions per category, currency and closing day."""
    train_df = _split_valid_auctions(read_table(spark, data_dir, "auctions")).filter(
        col("split") == "train"
    )
    return level_rates(train_df, CATEGORICAL_COLUMNS, "competitive").withColumnRenamed(
        "rows", "auctions"
    )


def auction_level_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each auction's categorical columns with levels merged per ``LEVEL_GROUPS``."""
    auctions = read_table(spark, data_dir, "auctions").select(
        "auction_no", *CATEGORICAL_COLUMNS
    )
    return merge_levels(auctions, LEVEL_GROUPS)


def auction_dummy_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build feature vectors for valid auctions, one-hot encoding the levels seen in training."""
    encoded = encode_auctions(read_table(spark, data_dir, "auctions"))
    feature_names = encoded.features.select("index", "feature").orderBy("index")
    Output(spark, out_dir).csv("feature_names", feature_names)
    features = dense_features(encoded.width).alias("features")
    return encoded.rows.select("auction_no", "split", features, "active")


def auction_chi2_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's chi-square score against the label and flag significant features."""
    encoded = encode_auctions(read_table(spark, data_dir, "auctions"))
    return chi2_scores(encoded.train, encoded.features).drop("index")


def auction_model_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weights of the three logistic models, with features ranked by absolute weight."""
    encoded = encode_auctions(read_table(spark, data_dir, "auctions"))
    subsets = _feature_subsets(encoded, chi2_scores(encoded.train, encoded.features))
    return _weights(
        encoded, fit_logistic_models(encoded.train, encoded.width, subsets), subsets
    )


def auction_validation_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score the validation set with the reduced model; return no rows if training lacks a class."""
    encoded = encode_auctions(read_table(spark, data_dir, "auctions"))
    indices = _feature_subsets(encoded, chi2_scores(encoded.train, encoded.features))[
        "reduced"
    ]
    model = fit_logistic_models(encoded.train, encoded.width, {"reduced": indices}).get(
        "reduced"
    )
    if model is None:
        schema = "auction_no bigint, actual int, probability double, predicted int"
        return create_local_df(spark, [], schema)
    scores = encoded.validation.select(
        "auction_no",
        col("label").alias("actual"),
        model.probability().alias("probability"),
    )
    scores = scores.withColumn("predicted", (col("probability") > 0.5).cast("int"))
    return Output(spark, out_dir).table("scores", scores)


def run_line_fit(points: DataFrame, output: Output) -> DataFrame:
    """Fit a line to ``(x, y)`` points by gradient descent and report the initial and final fit."""
    fit = fit_line_by_descent(points, "x", "y")
    lines = fit.selectExpr(
        "stack(2, 'start', 0, 0D, 0D, start_error, 'final', updates, b, m, error)"
        " AS (line, updates, b, m, error)"
    )
    output.report("lines", lines)
    return fit


def line_fit_descent(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a linear regression of closing on opening price using regularised gradient descent."""
    auctions = read_table(spark, data_dir, "auctions")
    points = auctions.select(
        col("open_price").alias("x"), col("close_price").alias("y")
    )
    return run_line_fit(points, Output(spark, out_dir))
