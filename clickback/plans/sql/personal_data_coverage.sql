-- Users matchable by hashed email, by names with address, by country, and by email and names together.
WITH r AS (
    SELECT user_id, lower(trim(email, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) AS e,
           trim(first_name, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) <> '' OR trim(last_name, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) <> '' AS n,
           trim(country, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) <> '' AS c
    FROM dim_users
),
f AS (
    SELECT user_id, COALESCE(strpos(e, '@') > 0 AND length(substr(e, strpos(e, '@') + 1)) > 0, false) AS e,
           COALESCE(n, false) AS n, COALESCE(c, false) AS c
    FROM r
),
per_user AS (SELECT user_id, bool_or(e) AS e, bool_or(n) AS n, bool_or(c) AS c, bool_or(e AND n) AS b
             FROM f GROUP BY user_id)
SELECT COUNT(*) AS users, COUNT(*) FILTER (WHERE e) AS with_email, COUNT(*) FILTER (WHERE n) AS with_name,
       COUNT(*) FILTER (WHERE c) AS with_country, COUNT(*) FILTER (WHERE b) AS with_both
FROM per_user
