-- Every user name with its live staff user of the lowest id.
WITH live AS (
    SELECT *, row_number() OVER (PARTITION BY user_name ORDER BY id) AS place FROM users WHERE deleted = 0
)
SELECT l.id, k.user_name, l.first_name, l.last_name, l.title, l.email1, l.email2, l.secondaryemail
FROM (SELECT DISTINCT user_name FROM users WHERE user_name <> '') k
LEFT JOIN live l ON l.user_name = k.user_name AND l.place = 1
