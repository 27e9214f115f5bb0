WITH feed AS (SELECT * FROM bronze_changes),
checks (commit_version, expectation, dataset, met) AS (
    SELECT _commit_version, 'english', 'profiles_quarantine', language <> 'en'
    FROM {{parsed}}
    WHERE parsed
    UNION ALL
    SELECT _commit_version, 'valid_language', 'profiles', language = 'en'
    FROM {{changes}}
)
SELECT
    commit_version, expectation, dataset,
    count(*) FILTER (met) AS passed_records,
    count(*) FILTER (met IS NOT TRUE) AS failed_records,
    count(*) FILTER (met IS NULL) AS null_records
FROM checks
GROUP BY commit_version, expectation, dataset
