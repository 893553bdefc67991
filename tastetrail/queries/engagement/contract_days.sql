SELECT DISTINCT contract, log_date FROM content_log WHERE contract IS NOT NULL
