-- uses: legs
WITH offences(check_name, key_value) AS (
    SELECT 'leg_unknown_account', account_rk FROM legs ANTI JOIN md_account_d USING (account_rk)
    UNION ALL
    SELECT 'leg_outside_validity', account_rk FROM legs l SEMI JOIN md_account_d USING (account_rk)
    WHERE NOT EXISTS (
        FROM md_account_d a WHERE a.account_rk = l.account_rk AND oper_date BETWEEN data_actual_date AND data_actual_end_date
    )
    UNION ALL SELECT 'leg_without_snapshot', account_rk FROM legs ANTI JOIN ft_balance_f USING (account_rk)
    UNION ALL SELECT 'snapshot_unknown_account', account_rk FROM ft_balance_f ANTI JOIN md_account_d USING (account_rk)
    UNION ALL SELECT 'deal_unknown_account', account_rk FROM deal_info ANTI JOIN md_account_d USING (account_rk)
    UNION ALL SELECT 'deal_unknown_product', product_rk FROM deal_info ANTI JOIN product_info USING (product_rk)
    UNION ALL SELECT 'holiday_unknown_deal', deal_rk FROM loan_holiday ANTI JOIN deal_info USING (deal_rk)
)
SELECT *, count(*) AS affected FROM offences WHERE key_value IS NOT NULL GROUP BY ALL
