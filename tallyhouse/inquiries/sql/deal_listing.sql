SELECT DATE '2018-02-01' AS report_date, deal_rk, deal_num AS deal_number, deal_name, deal_sum FROM deal_info
