-- Cleaned users: the phone's ASCII digits split into a 10-digit number and
-- a country code when there are 11 to 14 of them, else two empty strings.
WITH d AS (
  SELECT *, regexp_replace(coalesce(phone, ''), '[^0-9]', '', 'g') AS digits FROM shop_users
)
SELECT _id.oid AS _id, first_name, last_name, email, timezone('UTC', registration_date) AS registration_date,
       CASE WHEN length(digits) BETWEEN 11 AND 14 THEN right(digits, 10) ELSE '' END AS cleaned_phone,
       CASE WHEN length(digits) BETWEEN 11 AND 14 THEN left(digits, length(digits) - 10) ELSE '' END AS country_code
FROM d
