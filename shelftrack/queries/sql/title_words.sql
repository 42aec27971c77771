-- Expression: the words of a name, without case and accents.
regexp_extract_all(replace(strip_accents(lower(name)), 'đ', 'd'), '[a-z0-9]+')
