-- uses: search_etl_job
FROM search_etl_job AS stored(
    user_id, most_search_June, most_search_July, category_june, category_july, Trending_Type, Previous
)
