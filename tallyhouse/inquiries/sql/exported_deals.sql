SELECT * REPLACE (nullif(deal_num, '') AS deal_num, nullif(deal_name, '') AS deal_name, nullif(deal_type_cd, '') AS deal_type_cd)
FROM deal_info
