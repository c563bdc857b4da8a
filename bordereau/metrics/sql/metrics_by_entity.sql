-- uses: multi_carrier_fact as fact, metric_inputs
SELECT carrier_code, entity, entity_id,
       cast_to_type(sum(COLUMNS('^m_(.*)')), first(COLUMNS('^m_(.*)'))) AS '\1'
FROM metric_inputs UNPIVOT INCLUDE NULLS (
    entity_id FOR entity IN (claim_id AS claim, claimant_id AS claimant, location_id AS location))
GROUP BY carrier_code, entity, entity_id
