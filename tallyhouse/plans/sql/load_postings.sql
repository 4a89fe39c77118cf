-- uses: staged_postings, extract_files
SELECT * FROM staged_postings
UNION ALL
SELECT * FROM ft_posting_f WHERE NOT EXISTS (FROM extract_files WHERE table_name = 'ft_posting_f' AND is_accepted)
