-- uses: latest_accounts
SELECT to_timestamp(quarter * 900) AS window_start, to_timestamp(quarter * 900 + 3600) AS window_end, ledger_account,
       currency_code, count(*) AS postings, coalesce(sum(p.debet_amount), 0) AS debet_amount,
       max(p.debet_amount) AS largest_amount
FROM (SELECT *, floor(epoch(received_at) / 900) - unnest(range(4)) AS quarter FROM ft_posting_f WHERE received_at IS NOT NULL) p
LEFT JOIN latest_accounts ON account_rk = debet_account_rk
GROUP BY ALL
