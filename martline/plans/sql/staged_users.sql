-- Staged users: ids unwrapped, every other column unchanged.
SELECT _id.oid AS _id, first_name, last_name, email, phone, timezone('UTC', registration_date) AS registration_date
FROM shop_users
