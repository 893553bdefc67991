-- uses: pseudonymize_searches, sample_users
FROM pseudonymize_searches SEMI JOIN sample_users USING (anon_user_id)
