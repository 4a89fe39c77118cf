SELECT * REPLACE (upper(trim(deal_type_cd, ' ')) AS deal_type_cd, nullif(deal_name, '') AS deal_name) FROM deal_info
