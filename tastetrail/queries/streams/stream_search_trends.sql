-- uses: user_months
SELECT
    this.* EXCLUDE (month_number),
    earlier.genre AS previous_genre,
    CASE this.genre = earlier.genre WHEN true THEN 'Unchanged' WHEN false THEN 'Changed' END
        AS trending_type
FROM user_months AS this
LEFT JOIN user_months AS earlier
    ON earlier.user_id = this.user_id AND earlier.month_number = this.month_number - 1
