WITH RECURSIVE links AS (
    SELECT DISTINCT unnest([policy_no, prior_policy_no]) AS a,
                    unnest([prior_policy_no, policy_no]) AS b
    FROM carrier_a_feed
    WHERE policy_no IS NOT NULL AND prior_policy_no IN (SELECT policy_no FROM carrier_a_feed)
), reached(policy_no, origin) AS (
    SELECT policy_no, policy_no FROM carrier_a_feed WHERE policy_no IS NOT NULL
    UNION
    SELECT b, origin FROM reached JOIN links ON a = policy_no WHERE origin < b
), members AS (
    SELECT policy_no, min(origin) AS account_id FROM reached GROUP BY ALL
), accounts AS (
    SELECT account_id, count(DISTINCT policy_no) AS account_policies,
           count(DISTINCT claim_no) AS account_claims, min(inception_date) AS first_inception
    FROM members JOIN carrier_a_feed USING (policy_no)
    GROUP BY ALL
)
SELECT * FROM members JOIN accounts USING (account_id)
