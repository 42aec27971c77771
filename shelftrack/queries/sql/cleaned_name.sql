-- Column: the product name made from name_raw.
regexp_replace(replace(coalesce(name_raw, ''), '...', ''),
               '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS name
