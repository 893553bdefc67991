-- uses: first_items
SELECT keyword, genre, batch_id
FROM first_items
WHERE keyword <> '' AND genre <> ''
QUALIFY row_number() OVER (PARTITION BY keyword ORDER BY batch_id DESC) = 1
