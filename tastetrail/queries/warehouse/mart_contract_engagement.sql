-- uses: content_fact
SELECT
    contract,
    CASE WHEN activedays >= 20 THEN 'High' WHEN activedays >= 10 THEN 'Medium' ELSE 'Low' END
        AS engagement_level,
    most_watched,
    taste
FROM content_fact
