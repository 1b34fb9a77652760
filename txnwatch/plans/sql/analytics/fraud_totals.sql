SELECT fraud_count, flagged_amount, fraud_amount FROM books
