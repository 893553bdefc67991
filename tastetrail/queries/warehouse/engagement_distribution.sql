-- uses: mart_contract_engagement
SELECT engagement_level, count(*) AS contracts FROM mart_contract_engagement GROUP BY ALL
