-- Each date text of raw_rows, read as a policy date and as a claim date.
WITH texts AS (
    SELECT DISTINCT unnest([eff_dt, exp_dt, acc_dt, rpt_dt]) AS text FROM raw_rows
), forms(pattern, format, for_policy, for_claim) AS (
    VALUES ('(\d\d?/\d\d?/\d{4})', '%m/%d/%Y', true, true),
           ('(\d\d?-\d\d?-\d{4})', '%m-%d-%Y', true, false),
           ('(\d{4}-\d\d?-\d\d?)', '%Y-%m-%d', true, true),
           ('(\d{8})', '%Y%m%d', true, false),
           ('(?s)(\d{4}-\d\d?-\d\d?)[ T].*', '%Y-%m-%d', false, true),
           ('(\d\d?-[A-Za-z]{3}-\d{4})', '%d-%b-%Y', false, true)
), readings AS (
    SELECT text, for_policy, for_claim, regexp_extract(trim(text, ' '), pattern, 1) AS part,
           CASE format WHEN '%m/%d/%Y' THEN try_strptime(part, '%m/%d/%Y')
                       WHEN '%m-%d-%Y' THEN try_strptime(part, '%m-%d-%Y')
                       WHEN '%Y-%m-%d' THEN try_strptime(part, '%Y-%m-%d')
                       WHEN '%Y%m%d' THEN try_strptime(part, '%Y%m%d')
                       ELSE try_strptime(part, '%d-%b-%Y') END::DATE AS day
    FROM texts JOIN forms ON regexp_full_match(trim(text, ' '), pattern)
)
SELECT text, max(day) FILTER (for_policy) AS policy_day, max(day) FILTER (for_claim) AS claim_day
FROM readings
WHERE day >= DATE '0001-01-01'
GROUP BY text
