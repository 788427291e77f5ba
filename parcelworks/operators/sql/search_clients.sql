-- Clients whose name, e-mail or phone contains 'an', newest registration first.
SELECT row_number() OVER (ORDER BY registration_date DESC, id) AS position, id, full_name, email, phone, registration_date, status
FROM client_accounts
WHERE contains(upper(full_name), 'AN') OR contains(upper(email), 'AN') OR contains(upper(phone), 'AN')
