"""Rating zones: territories clustered by claim frequency and severity."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame

from bordereau.functions.sql import array_literal, literal, ratio
from bordereau.operators.rows import add_columns, summarize
from bordereau.plans.staging import IS_CLAIM
from bordereau.sources.workspace import checkpoint

_FEATURES = ("claim_share", "log_severity")
_NUM_INITS = 2
_MAX_ITERATIONS = 300


def rating_zones(
    fact_df: DataFrame, num_zones: int = 5, min_claims: int = 5, seed: int = 0
) -> DataFrame:
    """Return the features and k-means zone of each territory with at least ``min_claims`` claims.

    Features are scaled to unit variance, and constant features are ignored. The lowest-cost model
    across several initializations is used. Zones are numbered by ascending claim frequency.
    """
    profiles_df = summarize(
        fact_df.filter("terr IS NOT NULL"),
        ["terr"],
        claim_share=ratio("count(claim_id)", "count(*)"),
        log_severity=f"avg(if({IS_CLAIM}, log1p(greatest(tl_inc_indem, 0)), NULL))",
        claims="count(claim_id)",
    )
    eligible_df = checkpoint(
        profiles_df.filter(f"claims >= {max(min_claims, 1)}").drop("claims")
    )
    stddevs = eligible_df.selectExpr(
        *(f"stddev_pop({feature})" for feature in _FEATURES)
    ).first()
    # Round so that floating-point summation error does not make identical territories distinct.
    scaled_features = (
        (
            f"coalesce(round({feature} / {literal(stddev)}, 9), 0D)"
            if (stddev or 0) > 1e-12
            else "0D"
        )
        for feature, stddev in zip(_FEATURES, stddevs, strict=True)
    )
    features_df = add_columns(
        eligible_df, features=f"array({', '.join(scaled_features)})"
    )
    num_clusters = min(num_zones, features_df.select("features").distinct().count())
    if num_clusters < 2:
        return add_columns(eligible_df, zone="1")

    kmeans = KMeans(k=num_clusters, maxIter=_MAX_ITERATIONS, initSteps=num_clusters)
    models = (
        kmeans.setSeed(seed + offset).fit(features_df) for offset in range(_NUM_INITS)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    zone_ids = (
        np.argsort(np.lexsort(np.transpose(best_model.clusterCenters())[::-1])) + 1
    )
    zone_expr = f"{array_literal(zone_ids.tolist())}[prediction] AS zone"
    return best_model.transform(features_df).selectExpr(*eligible_df.columns, zone_expr)
