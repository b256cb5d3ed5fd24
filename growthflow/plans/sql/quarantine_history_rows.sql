-- uses: checked_history
SELECT * FROM checked_history WHERE reason IS NOT NULL
