-- The eight contact text rules, each later rule seeing the rewritten text (RE2 regex dialect).
WITH c AS (
    SELECT id, name, age, email,
           regexp_replace(email, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]', '', 'g') AS clean_email,
           regexp_replace(name, '[aeiou]', 'X', 'g') AS masked
    FROM contacts
)
SELECT id, regexp_replace(masked, '[^\p{L}\p{N}_]', ' ', 'g') AS name, age, clean_email AS email,
       CASE WHEN regexp_matches(name, '[\p{L}\p{N}_]\n?$') THEN regexp_extract(name, '([\p{L}\p{N}_]+)\n?$', 1) END AS last_name,
       coalesce(strpos(clean_email, 'yahoo.com') > 0 OR strpos(clean_email, 'outlook.com') > 0, false) AS domain_match,
       coalesce(regexp_matches(name, '^J[^\n]*e\n?$'), false) AS je_name,
       coalesce(regexp_matches(masked, '\p{Nd}'), false) AS has_digit,
       coalesce(regexp_matches(regexp_replace(masked, '[^\p{L}\p{N}_]', ' ', 'g'), '[\p{L}\p{N}_][\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}][\p{L}\p{N}_]'), false) AS two_words
FROM c
