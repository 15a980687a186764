-- Contacts whose name has a word character, one whitespace character and a word character in a row.
SELECT * FROM contacts WHERE regexp_matches(name, '[\p{L}\p{N}_][\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}][\p{L}\p{N}_]')
