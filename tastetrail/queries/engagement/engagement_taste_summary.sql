-- uses: content_fact, mart_contract_engagement
SELECT
    coalesce(mart.engagement_level, 'ALL') AS engagement_level,
    coalesce(mart.most_watched, 'ALL') AS most_watched,
    count(*) AS contracts,
    sum(giai_tri + phim_truyen + thieu_nhi + the_thao + truyen_hinh)::BIGINT AS total_duration,
    avg(activedays) AS mean_activedays
FROM content_fact JOIN mart_contract_engagement AS mart USING (contract)
GROUP BY CUBE (mart.engagement_level, mart.most_watched)
HAVING contracts > 0
