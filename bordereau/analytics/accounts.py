"""Group policies into accounts when each renewal is issued under a new policy number."""

from pyspark.sql import DataFrame

from bordereau.operators.components import connected_components
from bordereau.operators.rows import summarize, union_all
from bordereau.sources.workspace import checkpoint


def policy_accounts(feed_df: DataFrame) -> DataFrame:
    """Return each policy in a raw exposure feed with its account ID and account totals.

    Accounts are the connected components of the undirected graph defined by ``prior_policy_no``.
    Prior policy numbers that match no policy in the feed are ignored. The account ID is the
    smallest policy number in the component.
    """
    policy_rows = feed_df.filter("policy_no IS NOT NULL")
    policies = checkpoint(
        summarize(policy_rows, ["policy_no"], inception="min(inception_date)")
    )
    policy_keys = policies.selectExpr("policy_no AS prior_policy_no")
    candidate_edges = policy_rows.selectExpr("policy_no", "prior_policy_no").distinct()
    edges = candidate_edges.join(policy_keys, "prior_policy_no", "semi")

    components = connected_components(edges).toDF("policy_no", "component")
    members = checkpoint(
        policies.join(components, "policy_no", "left").selectExpr(
            "policy_no", "inception", "coalesce(component, policy_no) AS component"
        )
    )
    claims = policy_rows.filter("claim_no IS NOT NULL").join(members, "policy_no")
    accounts = summarize(
        union_all([members, claims.selectExpr("component", "claim_no").distinct()]),
        ["component"],
        account_id="min(policy_no)",
        account_policies="count(policy_no)",
        account_claims="count(claim_no)",
        first_inception="min(inception)",
    )
    # Spark can split a skewed account across tasks only if no aggregate feeds the join directly.
    joined = members.join(checkpoint(accounts), "component")
    return joined.drop("component", "inception")
