-- uses: parsed_lines
SELECT * EXCLUDE (wrapped) FROM parsed_lines
