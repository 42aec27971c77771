WITH records AS ({{json_listing_extract}}), cleaned AS ({{cleaned_api_fields}})
SELECT crawl_date, term_id, page, pos, 'api' AS source, name, price, sold_count, review_count,
       review_score, {{keyword_tags}}, original_price, shop_name, {{derived_metrics}}
FROM ({{valid_page_prefix}}) JOIN cleaned USING (fetch_id)
