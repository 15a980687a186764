-- Last word of each contact name (Unicode word characters, one final line feed allowed).
SELECT id, name,
       CASE WHEN regexp_matches(name, '[\p{L}\p{N}_]\n?$') THEN regexp_extract(name, '([\p{L}\p{N}_]+)\n?$', 1) END AS last_name
FROM contacts
