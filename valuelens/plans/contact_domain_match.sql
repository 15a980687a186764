-- Contacts whose address mentions yahoo.com or outlook.com.
SELECT * FROM contacts WHERE strpos(email, 'yahoo.com') > 0 OR strpos(email, 'outlook.com') > 0
