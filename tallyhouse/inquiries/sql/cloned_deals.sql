SELECT * FROM deal_info
