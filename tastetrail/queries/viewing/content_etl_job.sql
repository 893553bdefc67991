-- uses: facts_by_feed
SELECT * EXCLUDE (feed) FROM facts_by_feed WHERE feed = 'files'
