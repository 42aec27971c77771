WITH words AS (
    SELECT word, count(*) AS products,
           count(*) FILTER (coalesce(brand, 'Unknown') = 'Unknown') AS unbranded
    FROM (SELECT brand, unnest(list_distinct({{title_words}})) AS word FROM all_products)
    WHERE regexp_full_match(word, '[a-z]{3,}')
    GROUP BY word
)
SELECT word, row_number() OVER (ORDER BY unbranded DESC, word)::INT AS word_rank, products,
       unbranded, unbranded / products AS unbranded_share
FROM words
WHERE unbranded >= 2 AND 4 * unbranded >= 3 * products
QUALIFY word_rank <= 100
