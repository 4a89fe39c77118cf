-- uses: accepted_rows
SELECT cell['oper_date']::DATE AS oper_date, cell['credit_account_rk']::BIGINT AS credit_account_rk,
       cell['debet_account_rk']::BIGINT AS debet_account_rk, cell['credit_amount']::DECIMAL(23, 8) AS credit_amount,
       cell['debet_amount']::DECIMAL(23, 8) AS debet_amount, cell['received_at']::TIMESTAMPTZ AS received_at
FROM accepted_rows WHERE table_name = 'ft_posting_f'
