-- The balance mart from its opening day to the end of February.
-- uses: balance_states, opening_balance
SELECT * FROM opening_balance
UNION ALL
SELECT * EXCLUDE (with_late) FROM balance_states WHERE with_late
