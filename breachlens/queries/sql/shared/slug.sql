-- The lower-cased words of a name, joined by hyphens.
lower(replace(trim(regexp_replace($1, '[\t-\r\x{85}\p{Z}]+', ' ', 'g'), ' '), ' ', '-'))
