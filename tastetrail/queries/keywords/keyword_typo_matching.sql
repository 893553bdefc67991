-- uses: folded_keywords, titles
-- Two texts are at most one edit apart if they agree on both sides of a gap of 0 or 1 characters.
WITH cuts AS (
    SELECT *, unnest(range(length(folded) + 1)) AS cut
    FROM folded_keywords
    WHERE length(folded) BETWEEN 1 AND (SELECT max(length(keyword)) + 1 FROM titles)
),
gaps AS (
    SELECT *, left(folded, cut) AS head, unnest([folded[cut + 1:], folded[cut + 2:]]) AS tail
    FROM cuts
)
SELECT
    candidate.keyword,
    target.keyword AS matched_keyword,
    (candidate.folded <> target.folded)::INT AS edits,
    genre,
    candidate.searches
FROM (FROM gaps ANTI JOIN keyword_labels USING (keyword)) AS candidate
JOIN (FROM gaps JOIN titles USING (keyword)) AS target USING (head, tail)
QUALIFY row_number() OVER (PARTITION BY candidate.keyword ORDER BY edits, matched_keyword) = 1
