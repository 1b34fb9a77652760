SELECT total_count, total_amount FROM books
