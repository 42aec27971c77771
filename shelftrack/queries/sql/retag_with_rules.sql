SELECT id,
       coalesce(arg_min(tag, rule_id) FILTER (applies_to = 'brand'), 'Unknown') AS new_brand,
       min(rule_id) FILTER (applies_to = 'brand') AS brand_rule_id,
       coalesce(arg_min(tag, rule_id) FILTER (applies_to = 'category'), 'Accessory')
           AS new_category,
       min(rule_id) FILTER (applies_to = 'category') AS category_rule_id,
       new_brand IS DISTINCT FROM brand OR new_category IS DISTINCT FROM category AS changed
FROM all_products
LEFT JOIN keyword_rules ON keyword <> '' AND contains(lower(name), lower(keyword))
GROUP BY id, brand, category
