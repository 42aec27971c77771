SELECT record_id, {{keyword_tags}} FROM (SELECT record_id, {{cleaned_name}} FROM raw_records)
