-- uses: content_daily_profile
SELECT
    contract,
    sum(COLUMNS(* EXCLUDE (contract, log_date, other_duration, totaldevices)))::BIGINT,
    max(totaldevices) AS totaldevices,
    count(*)::INT AS activedays
FROM content_daily_profile
GROUP BY contract
