-- Numeric text converted to the replica's types, with the failing columns.
WITH c AS (SELECT DISTINCT seq, subscribe_time, sex, is_member FROM profile_changes),
     v AS (
  SELECT seq,
         CASE WHEN regexp_full_match(subscribe_time, '-?[0-9]+') THEN TRY_CAST(subscribe_time AS BIGINT) END AS st,
         CASE WHEN regexp_full_match(sex, '-?[0-9]+') THEN TRY_CAST(sex AS SMALLINT) END AS sx,
         CASE WHEN regexp_full_match(is_member, '-?[0-9]+') THEN TRY_CAST(is_member AS SMALLINT) END AS im,
         subscribe_time, sex, is_member
  FROM c)
SELECT seq, st AS subscribe_time, sx AS sex, im AS is_member,
       nullif(concat_ws(',',
         CASE WHEN subscribe_time IS NOT NULL AND st IS NULL THEN 'subscribe_time' END,
         CASE WHEN sex IS NOT NULL AND sx IS NULL THEN 'sex' END,
         CASE WHEN is_member IS NOT NULL AND im IS NULL THEN 'is_member' END), '') AS error
FROM v
