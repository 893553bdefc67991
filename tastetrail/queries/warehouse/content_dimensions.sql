-- uses: content_fact, app_categories
SELECT 'dim_contract' AS dimension, contract AS member FROM content_fact
UNION SELECT 'dim_content_category', category FROM app_categories
UNION SELECT 'dim_most_watched', most_watched FROM content_fact
UNION SELECT 'dim_device_profile', totaldevices::VARCHAR FROM content_fact
UNION SELECT
    'dim_activity_level',
    CASE WHEN activedays >= 20 THEN 'Highly Active' WHEN activedays >= 10 THEN 'Moderately Active'
        ELSE 'Low Activity' END
FROM content_fact
