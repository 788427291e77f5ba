-- Staff with an existing role whose name, login or phone contains 'el', earliest hire first.
SELECT row_number() OVER (ORDER BY u.hire_date, u.id) AS position, u.id, u.login, u.full_name, u.phone, u.status, u.hire_date, r.name AS role_name
FROM staff u JOIN staff_roles r ON u.role_id = r.id
WHERE contains(upper(u.full_name), 'EL') OR contains(upper(u.login), 'EL') OR contains(upper(u.phone), 'EL')
