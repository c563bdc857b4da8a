-- The lookup rows of each of the builds: its set's, or else the standard codes and size bands.
WITH standard(lookup, code, mapped_code, band_min, band_max) AS (
    SELECT 'asl_to_subline', unnest(['171', '172', '181', '182']),
           unnest(['GL-PO', 'GL-PO', 'GL-PC', 'GL-PC']), NULL, NULL
    UNION ALL
    SELECT 'asl_to_coverage', unnest(['171', '172', '181', '182']),
           unnest(['OCC', 'CM', 'OCC', 'CM']), NULL, NULL
    UNION ALL
    SELECT 'claim_status_codes', unnest(['OPEN', 'CLSD', 'REOP']), unnest(['O', 'C', 'R']),
           NULL, NULL
    UNION ALL
    SELECT 'policy_size_bands', unnest(['MICRO', 'SMALL', 'MEDIUM', 'LARGE', 'JUMBO']), NULL,
           unnest([0, 5001, 25001, 100001, 500001]), unnest([5000, 25000, 100000, 500000])
    UNION ALL
    SELECT 'size_of_loss_bands', unnest(range(1, 12))::VARCHAR, NULL,
           unnest([0] || tops) + 1, unnest(tops)
    FROM (SELECT [5000, 10000, 25000, 50000, 100000, 250000, 500000, 1000000, 2000000, 3000000]
              AS tops)
), chosen AS (
    SELECT build, own.* EXCLUDE (set_name) FROM builds JOIN own_lookups own USING (set_name)
    UNION ALL BY NAME
    SELECT * EXCLUDE (set_name)
    FROM (SELECT build, set_name, standard.* FROM builds, standard)
    ANTI JOIN own_lookups USING (set_name, lookup)
)
SELECT *, coalesce(band_max, if(lookup = 'policy_size_bands', 999999999, 999999999999)) AS band_top
FROM chosen
