"""Predict fund types from price movements to detect mislabelled registry entries."""

from functools import partial, reduce

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundspark.learning.behaviour import FEATURE_COLUMNS, fund_returns, extract_features
from fundspark.operators.ordering import with_row_number
from fundspark.session import pin, checkpoint_with_metrics, run_concurrently

_NUM_FOLDS = 4
_RANDOM_FOREST_PARAMS = {"numTrees": 30, "maxDepth": 6, "bootstrap": False, "seed": 7}

_EXTRA_FEATURES = {
    "mean_move": "avg(least(abs(daily_return), 0.05))",
    "flat_share": "count_if(daily_return = 0) / count(*)",
    "weekend_share": "count_if(weekday(nav_date) >= 5) / count(*)",
    "with_market": "avg(signum(daily_return) * breadth)",
}
_MODEL_FEATURES = [*FEATURE_COLUMNS, *_EXTRA_FEATURES]


def _build_labelled_features(prices_df: DataFrame, funds_df: DataFrame) -> DataFrame:
    returns_df = fund_returns(prices_df)
    breadth_df = returns_df.groupBy("nav_date").agg(
        F.avg(F.signum("daily_return")).alias("breadth")
    )
    extra_aggs = (
        F.expr(f"{expression} AS {name}")
        for name, expression in _EXTRA_FEATURES.items()
    )
    # Safe to broadcast: market breadth has one row per date, regardless of the number of funds.
    features_df = extract_features(
        returns_df.join(F.broadcast(breadth_df), "nav_date"), *extra_aggs
    )
    return features_df.join(funds_df.select("isin", "fund_type"), "isin")


def predict_types(prices_df: DataFrame, funds_df: DataFrame) -> DataFrame:
    """Return each fund's `predicted_type` and `confidence` alongside its registry type.

    Predictions are out-of-fold: each fold is scored by a random forest trained on the other folds.
    A fund's own label therefore never leaks into its prediction, and the fraction of rows where
    the two types match is the cross-validated accuracy.
    """
    base_cols = ["isin", "return_count", "fund_type"]
    labelled_df, metrics = checkpoint_with_metrics(
        _build_labelled_features(prices_df, funds_df), funds=F.count("*")
    )
    num_folds = min(_NUM_FOLDS, metrics["funds"])
    if num_folds < 2:
        return labelled_df.selectExpr(
            *base_cols, "string(NULL) AS predicted_type", "double(NULL) AS confidence"
        )

    # Round-robin assignment in volatility order stratifies the folds without using labels.
    ranked_df = pin(with_row_number(labelled_df, ["median_move", "isin"]))
    # handleInvalid="keep" adds an extra class, so training works even if all funds share one type.
    label_indexer = StringIndexer(
        inputCol="fund_type",
        outputCol="label",
        stringOrderType="alphabetAsc",
        handleInvalid="keep",
    ).fit(ranked_df)
    assembler = VectorAssembler(inputCols=_MODEL_FEATURES, outputCol="features")
    assembled_df = assembler.transform(label_indexer.transform(ranked_df))

    def predict_fold(fold: int) -> DataFrame:
        is_held_out = F.col("position") % num_folds == fold
        model = RandomForestClassifier(**_RANDOM_FOREST_PARAMS).fit(
            assembled_df.where(~is_held_out)
        )
        return model.transform(assembled_df.where(is_held_out))

    fold_predictions = run_concurrently(
        *(partial(predict_fold, fold) for fold in range(num_folds))
    )
    predictions_df = reduce(DataFrame.unionByName, fold_predictions)
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_type", labels=label_indexer.labels
    )
    confidence = F.array_max(vector_to_array(F.col("probability"))).alias("confidence")
    return label_decoder.transform(predictions_df).select(
        *base_cols, "predicted_type", confidence
    )
