-- Names with lower-case ASCII vowels masked.
SELECT id, regexp_replace(name, '[aeiou]', 'X', 'g') AS name FROM contacts
