SELECT keyword, genre FROM keyword_labels WHERE genre IN ('C-DRAMA', 'K-DRAMA', 'Action', 'Horror')
