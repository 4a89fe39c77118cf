WITH
cuts AS (SELECT DISTINCT account_rk, unnest([data_actual_date, data_actual_end_date + 1]) AS first_day FROM md_account_d),
pieces AS (SELECT *, lead(first_day) OVER (PARTITION BY account_rk ORDER BY first_day) - 1 AS last_day FROM cuts),
described AS (
    SELECT account_rk, first_day, last_day, account_number, char_type, currency_rk, currency_code
    FROM pieces JOIN md_account_d USING (account_rk)
    WHERE first_day BETWEEN data_actual_date AND data_actual_end_date
    QUALIFY row_number() OVER (PARTITION BY account_rk, first_day ORDER BY data_actual_date DESC) = 1
),
runs AS (
    SELECT *, last_day - sum(last_day - first_day + 1) OVER (
        PARTITION BY account_rk, account_number, char_type, currency_rk, currency_code ORDER BY first_day
    )::INT AS run
    FROM described
)
SELECT account_rk, row_number() OVER (PARTITION BY account_rk ORDER BY min(first_day))::INT AS version_no,
       min(first_day) AS valid_from, max(last_day) AS valid_to, account_number, char_type, currency_rk, currency_code
FROM runs GROUP BY account_rk, account_number, char_type, currency_rk, currency_code, run
