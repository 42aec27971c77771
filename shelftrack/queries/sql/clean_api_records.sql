WITH records AS (SELECT * FROM raw_records WHERE source = 'api')
SELECT record_id, name, price, sold_count, review_count, review_score, original_price, shop_name
FROM ({{cleaned_api_fields}})
