-- uses: form_101, latest_chart
SELECT depth::INT AS depth, if(depth > 0, f.chapter, NULL) AS chapter, if(depth > 1, section_number, NULL) AS section_number,
       if(depth > 2, ledger1_account, NULL) AS ledger1_account, if(depth > 3, ledger_account, NULL) AS ledger_account,
       sum(balance_in_total) AS balance_in, sum(turn_deb_total) AS turn_deb, sum(turn_cre_total) AS turn_cre,
       sum(if(characteristic = chr(1040), balance_out_total, 0)) AS active_out,
       sum(if(characteristic = chr(1055), balance_out_total, 0)) AS passive_out,
       sum(if(characteristic IN (chr(1040), chr(1055)), 0, balance_out_total)) AS other_out
FROM form_101 f LEFT JOIN latest_chart USING (ledger_account), range(5) depths(depth)
GROUP BY ALL
