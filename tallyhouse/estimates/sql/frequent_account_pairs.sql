SELECT debet_account_rk, credit_account_rk, count(*) AS postings, sum(count(*)) OVER ()::BIGINT AS total_postings
FROM ft_posting_f GROUP BY debet_account_rk, credit_account_rk QUALIFY postings * 1000 >= total_postings
