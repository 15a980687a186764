-- Names with each non-word character replaced by a space.
SELECT id, regexp_replace(name, '[^\p{L}\p{N}_]', ' ', 'g') AS name FROM contacts
