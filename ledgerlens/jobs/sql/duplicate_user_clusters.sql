WITH RECURSIVE contacts AS (
    SELECT id, unnest(['email ' || nullif(lower(trim(email, ' ')), ''),
                       'phone ' || nullif(regexp_replace(phone_number, '[^0-9]', '', 'g'), '')])
               AS contact
    FROM bank_users
),
links AS (
    SELECT DISTINCT one.id AS a, other.id AS b
    FROM contacts one JOIN contacts other ON one.contact = other.contact AND one.id <> other.id
),
{{shared/components}}
SELECT node AS user_id, smallest AS cluster_id, members AS cluster_size FROM components
