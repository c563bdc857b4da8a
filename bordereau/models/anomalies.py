"""Peer-group outlier detection for claims, to find likely booking errors that fixed rules miss."""

from pyspark.sql import DataFrame

from bordereau.functions.codes import normalize_code
from bordereau.functions.sql import literal, named
from bordereau.operators.joins import broadcast_if_small
from bordereau.operators.rows import add_columns, unpivot, summarize
from bordereau.plans.staging import IS_CLAIM
from bordereau.sources.workspace import checkpoint, materialize

_LOSS = "greatest(abs(incurred), abs(paid))"
_EXPENSE = "greatest(abs(incurred_alae), abs(paid_alae))"

# Anomaly signals, on a log scale. Zero loss, zero expense and paid below incurred are all common,
# so they are not treated as anomalous.
SIGNALS = {
    "amount": f"ln({_LOSS})",
    "expense": f"ln({_EXPENSE}) - ln({_LOSS})",
    "expense_only": f"if({_LOSS} = 0, ln({_EXPENSE}), NULL)",
    "overpaid": "greatest(0, log1p(greatest(paid - recovered, 0)) - log1p(abs(incurred)))",
    "overpaid_alae": "greatest(0, log1p(abs(paid_alae)) - log1p(abs(incurred_alae)))",
    "delay": "signum(report_delay) * log1p(abs(report_delay))",
}

# Peer group keys, from most to least specific. A key is null if any of its inputs is null.
_PEER_KEYS = {
    "class_and_cause": "concat(class, ':', cause)",
    "cause": "concat(':', cause)",
    "all": "if(claim_id IS NULL, NULL, '')",
}

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
_MIN_SPREAD = 0.25


def score_anomalies(claims_df: DataFrame, min_peers: int = 50) -> DataFrame:
    """Return distinct claim bookings with ``score`` and ``anomaly_rank`` (1 is most anomalous).

    Each ``<signal>_z`` is a robust z-score against the most specific peer group with at least
    ``min_peers`` values. It uses the median and interquartile range so that outliers do not
    distort the baseline. ``score`` is the Euclidean norm of the z-scores, and ``main_signal`` is
    the signal with the largest absolute z-score.
    """
    projected_df = claims_df.filter(IS_CLAIM).selectExpr(
        "policy_id",
        "claim_id",
        "class_cd AS class",
        f"{normalize_code('tol')} AS cause",
        "tl_inc_indem AS incurred",
        "tl_paid_indem AS paid",
        "CAST(coalesce(recovery_amt, 0) AS DOUBLE) AS recovered",
        "i_alae AS incurred_alae",
        "p_alae AS paid_alae",
        "datediff(rpt_date, acc_date) AS report_delay",
    )
    bookings_df = materialize(projected_df.distinct(), "claim-bookings")
    quartiles_df = broadcast_if_small(
        checkpoint(_compute_peer_quartiles(bookings_df, min_peers))
    )

    joined_df = bookings_df
    for group, key in _PEER_KEYS.items():
        group_df = quartiles_df.toDF("peers", f"{group}_norms")
        joined_df = (
            add_columns(joined_df, peers=key)
            .join(group_df, "peers", "left")
            .drop("peers")
        )
    z_scores = {f"{signal}_z": _robust_z_score(signal) for signal in SIGNALS}
    l2_norm = f"sqrt({' + '.join(f'coalesce(pow({name}, 2), 0)' for name in z_scores)})"
    abs_z_scores = ", ".join(f"abs({name})" for name in z_scores)
    when_clauses = " ".join(
        f"WHEN abs({signal}_z) THEN {literal(signal)}" for signal in SIGNALS
    )
    scored_df = add_columns(
        joined_df.selectExpr(*bookings_df.columns, *named(z_scores)),
        main_signal=f"CASE greatest({abs_z_scores}) {when_clauses} END",
        score=f"rint({l2_norm} * 1000) / 1000",
    )
    return _rank_by_score(scored_df)


def _compute_peer_quartiles(bookings_df: DataFrame, min_peers: int) -> DataFrame:
    """Return a signal-to-quartiles map for each peer group with enough observations.

    Values are binned at a width of 0.05 first, so quartiles are computed from a small histogram.
    """
    values_df = unpivot(bookings_df, SIGNALS, "signal", "value").filter(
        "value IS NOT NULL"
    )
    exploded_df = add_columns(
        values_df, peers=f"explode(array({', '.join(_PEER_KEYS.values())}))"
    )
    histogram_df = summarize(
        exploded_df.filter("peers IS NOT NULL"),
        ["peers", "signal", "rint(value * 20) / 20 AS value"],
        n="count(*)",
    )
    quartiles_df = summarize(
        histogram_df.repartition("peers"),
        ["peers", "signal"],
        n="sum(n)",
        quartiles="percentile(value, array(0.25, 0.5, 0.75), n)",
    )
    return summarize(
        quartiles_df.filter(f"n >= {min_peers} OR peers = ''"),
        ["peers"],
        norms="map_from_entries(collect_list(struct(signal, quartiles)))",
    )


def _robust_z_score(signal: str) -> str:
    candidates = (f"{group}_norms[{literal(signal)}]" for group in _PEER_KEYS)
    quartiles = f"coalesce({', '.join(candidates)})"
    spread = (
        f"greatest(({quartiles}[2] - {quartiles}[0]) / {_NORMAL_IQR}, {_MIN_SPREAD})"
    )
    return f"({SIGNALS[signal]} - {quartiles}[1]) / {spread}"


def _rank_by_score(scored_df: DataFrame) -> DataFrame:
    """Rank claims by descending score without sorting them in one partition. Ties share a rank.

    Scores have three decimals and a bounded range, so the window runs over per-score counts.
    """
    counts_df = summarize(scored_df, ["score"], n="count(*)")
    ranks_df = counts_df.selectExpr(
        "score", "sum(n) OVER (ORDER BY score DESC) - n + 1 AS anomaly_rank"
    )
    ranked_df = scored_df.join(
        broadcast_if_small(checkpoint(ranks_df)), "score", "left"
    )
    return ranked_df.selectExpr(*scored_df.columns, "anomaly_rank")
