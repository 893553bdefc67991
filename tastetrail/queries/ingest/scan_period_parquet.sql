SELECT * EXCLUDE (folder), folder, folder[:6] AS period
FROM search_log
WHERE folder[:6] IN ('202206', '202207')
