-- uses: deals_missing_from_table
FROM deal_info UNION ALL FROM deals_missing_from_table
