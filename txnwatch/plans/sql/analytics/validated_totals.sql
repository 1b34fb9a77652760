SELECT validated_count, validated_amount FROM books
