-- Normalized, SHA-256 hashed email per dim_users row (white space as Python's str.strip, Gmail rules).
WITH e AS (SELECT user_id, lower(trim(email, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) AS e FROM dim_users),
p AS (SELECT user_id, e, strpos(e, '@') AS at_pos FROM e),
s AS (SELECT user_id, at_pos, split_part(e, '@', 1) AS local, substr(e, at_pos + 1) AS domain FROM p)
SELECT user_id,
       CASE WHEN at_pos > 0 AND length(domain) > 0 THEN sha256(
           CASE WHEN domain IN ('gmail.com', 'googlemail.com')
                THEN replace(split_part(local, '+', 1), '.', '') ELSE local END || '@' || domain) END AS email_sha256
FROM s
