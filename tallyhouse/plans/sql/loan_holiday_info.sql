-- uses: loan_mart_states
SELECT * EXCLUDE (repaired) FROM loan_mart_states WHERE NOT repaired
