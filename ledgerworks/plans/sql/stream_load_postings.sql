-- Postings table after the whole extract has streamed in: distinct rows.
SELECT DISTINCT * FROM ft_posting_f
