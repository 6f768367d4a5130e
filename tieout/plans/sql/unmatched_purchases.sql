-- uses: judged_purchases
SELECT * FROM judged_purchases WHERE outcome = 'unmatched'
