-- uses: account_overview
SELECT account_rk,
       CASE char_type WHEN chr(1040) THEN opening + debet_amount - credit_amount
                      WHEN chr(1055) THEN opening - debet_amount + credit_amount ELSE 0 END AS closing
FROM (SELECT account_rk, char_type, coalesce(COLUMNS('opening|amount'), 0) FROM account_overview)
