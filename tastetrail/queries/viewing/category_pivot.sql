-- uses: content_daily_profile
SELECT contract, sum(COLUMNS(* EXCLUDE (contract, log_date, totaldevices)))::BIGINT
FROM content_daily_profile
GROUP BY contract
