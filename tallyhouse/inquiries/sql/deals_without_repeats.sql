SELECT DISTINCT * FROM deal_info
