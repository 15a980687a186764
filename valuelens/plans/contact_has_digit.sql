-- Contacts whose name holds a decimal digit of any script.
SELECT * FROM contacts WHERE regexp_matches(name, '\p{Nd}')
