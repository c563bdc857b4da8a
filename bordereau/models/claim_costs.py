"""Claim frequency and severity models.

Both are ridge regressions on hashed rating factors. Feature hashing needs no vocabulary, so null
and unseen values need no special handling. L2 regularization shrinks states and classes with
little data towards the mean, similar to credibility weighting.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from bordereau.analytics.terms import TERM_KEY
from bordereau.functions.codes import normalize_code
from bordereau.functions.sql import literal, named
from bordereau.operators.rows import add_columns, filter_without_pushdown
from bordereau.plans.staging import IS_CLAIM
from bordereau.sources.workspace import materialize

_NUM_HASH_FEATURES = 1 << 14
_FIT_PARAMS = {"standardization": False, "maxIter": 30, "tol": 1e-4}

# Ridge penalties on the summed loss. They are fixed, so they matter less as training data grows.
_FREQUENCY_PENALTY = 5.0
_SEVERITY_PENALTY = 20.0

_MIN_PROBABILITY = 1e-6


def _premium_factors(premium_col: str) -> dict[str, str]:
    return {
        "log_premium": f"if({premium_col} > 0, ln({premium_col} / 10000), 0)",
        "has_premium": f"coalesce({premium_col} > 0, false)",
    }


_RATING_FACTORS = {name: name for name in ("st", "class", "top", "sub", "cov")}

FREQUENCY_FACTORS = {
    **_RATING_FACTORS,
    **_premium_factors("term_premium"),
    # Clamp the term length: under a month or over three years is probably a data entry error.
    "log_years": "ln(least(greatest(datediff(policy_exp_date, policy_eff_date), 30), 1096) / 365)",
    "is_inverted": "policy_exp_date < policy_eff_date",
}

SEVERITY_FACTORS = {
    **_RATING_FACTORS,
    **_premium_factors("wprem"),
    "cause": normalize_code("tol"),
}


def score_claim_frequency(terms_df: DataFrame, cutoff: date) -> DataFrame:
    """Predict the claim ``probability`` of each policy term effective on or after ``cutoff``.

    The model is trained on earlier terms, using only features known when a policy is written.
    """
    labelled_df = add_columns(terms_df, has_claim="claim_count > 0")
    features_df = _with_features(
        labelled_df, [*TERM_KEY, "has_claim"], FREQUENCY_FACTORS
    )
    is_training = f"policy_eff_date < {literal(cutoff)}"
    train_df = features_df.filter(is_training).selectExpr(
        "features", "CAST(has_claim AS DOUBLE) AS label"
    )
    scoring_df = features_df.filter(f"NOT {is_training}")

    num_rows, num_positives = train_df.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if 0 < num_positives < num_rows:
        model = LogisticRegression(
            regParam=_FREQUENCY_PENALTY / num_rows, **_FIT_PARAMS
        ).fit(train_df)
        scored_df = model.transform(scoring_df).withColumn(
            "chance", vector_to_array("probability")[1]
        )
    else:
        scored_df = add_columns(
            scoring_df, chance=literal((num_positives + 1) / (num_rows + 2))
        )
    low = literal(_MIN_PROBABILITY)
    high = literal(1 - _MIN_PROBABILITY)
    probability = f"least(greatest(chance, {low}), {high}) AS probability"
    return scored_df.selectExpr(*TERM_KEY, "has_claim", probability)


def score_claim_severity(fact_df: DataFrame, first_year: int) -> DataFrame:
    """Predict the log of the final loss for claim rows reported in or after ``first_year``.

    The model is trained on earlier claims that closed with a payment. Claim status and claim
    amounts are not used as features.
    """
    output_cols = ["policy_id", "claim_id", "rep_year", "claim_status", "tl_inc_indem"]
    is_settled = "claim_status = 'C' AND tl_inc_indem > 0"
    is_eligible = (
        f"rep_year >= {first_year} OR (rep_year < {first_year} AND {is_settled})"
    )
    features_df = _with_features(
        filter_without_pushdown(fact_df.filter(IS_CLAIM), is_eligible),
        output_cols,
        SEVERITY_FACTORS,
    )
    is_training = f"rep_year < {first_year}"
    train_df = features_df.filter(is_training).selectExpr(
        "features", "ln(tl_inc_indem) AS label"
    )
    scoring_df = features_df.filter(f"NOT {is_training}")

    num_rows, min_label, max_label = train_df.selectExpr(
        "count(*)", "min(label)", "max(label)"
    ).first()
    if min_label != max_label:
        regression = LinearRegression(
            regParam=_SEVERITY_PENALTY / num_rows, solver="l-bfgs", **_FIT_PARAMS
        )
        scored_df = regression.fit(train_df).transform(scoring_df)
    else:
        scored_df = add_columns(scoring_df, prediction=literal(min_label or 0.0))
    return scored_df.selectExpr(*output_cols, "prediction AS predicted_log")


def _with_features(
    df: DataFrame, keep_cols: list[str], factors: Mapping[str, str]
) -> DataFrame:
    """Add a hashed ``features`` vector, materializing its inputs once for training and scoring."""
    inputs = {f"factor_{name}": expression for name, expression in factors.items()}
    input_df = materialize(df.selectExpr(*keep_cols, *named(inputs)), "model-input")
    hasher = FeatureHasher(
        numFeatures=_NUM_HASH_FEATURES, inputCols=list(inputs), outputCol="features"
    )
    return hasher.transform(input_df)
