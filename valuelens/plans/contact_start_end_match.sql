-- Contacts whose name starts with J and ends with e on one line.
SELECT * FROM contacts WHERE regexp_matches(name, '^J[^\n]*e\n?$')
