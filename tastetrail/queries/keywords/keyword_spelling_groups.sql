-- uses: folded_keywords
SELECT
    *,
    count(*) OVER alike AS spellings,
    (sum(searches) OVER alike)::BIGINT AS group_searches,
    first(keyword) OVER (alike ORDER BY searches DESC, keyword) AS main_keyword
FROM folded_keywords
WHERE searches > 0 AND folded <> ''
WINDOW alike AS (PARTITION BY folded)
