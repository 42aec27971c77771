-- Columns: brand and category of a name, by the default keywords in priority order.
CASE
    WHEN regexp_matches(lower(name), 'iphone|macbook|ipad|apple') THEN 'Apple'
    WHEN regexp_matches(lower(name), 'samsung|galaxy|note|tab') THEN 'Samsung'
    WHEN regexp_matches(lower(name), 'xiaomi|redmi|mi') THEN 'Xiaomi'
    WHEN regexp_matches(lower(name), 'oppo|reno|find x') THEN 'OPPO'
    WHEN regexp_matches(lower(name), 'huawei|mate|p20|honor') THEN 'Huawei'
    WHEN regexp_matches(lower(name), 'asus|zenfone|rog') THEN 'Asus'
    WHEN regexp_matches(lower(name), 'lenovo|thinkpad|yoga') THEN 'Lenovo'
    WHEN regexp_matches(lower(name), 'dell|xps|inspiron') THEN 'Dell'
    WHEN regexp_matches(lower(name), 'hp|pavilion|envy') THEN 'HP'
    ELSE 'Unknown'
END AS brand,
CASE
    WHEN regexp_matches(lower(name), 'điện thoại|iphone') THEN 'Điện thoại'
    WHEN regexp_matches(lower(name), 'laptop|macbook|thinkpad|xps') THEN 'Laptop'
    WHEN regexp_matches(lower(name), 'máy tính bảng|ipad|galaxy tab') THEN 'Máy tính bảng'
    ELSE 'Accessory'
END AS category
