-- Present rows after the whole feed and all schema events: each id's newest change after the
-- last removal; columns with events hold values only from changes after they were last added.
WITH removal AS (SELECT coalesce(max(seq), -1) AS last_removal FROM profile_schema_events WHERE event IN ('truncate', 'drop_table')),
     cols AS (SELECT column_name, max(seq) AS changed, arg_max(event, seq) = 'drop_column' AS gone
              FROM profile_schema_events WHERE event IN ('add_column', 'drop_column') GROUP BY column_name),
     newest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn FROM profile_changes) r
                WHERE rn = 1 AND op <> 'D' AND seq > (SELECT last_removal FROM removal))
SELECT id, nickname, custom_name, openid, subscribe_time, sex, language, country, city,
       CASE WHEN NOT EXISTS (SELECT 1 FROM cols WHERE column_name = 'phone' AND (gone OR seq <= changed)) THEN phone END AS phone,
       email,
       CASE WHEN NOT EXISTS (SELECT 1 FROM cols WHERE column_name = 'address' AND (gone OR seq <= changed)) THEN address END AS address,
       is_member, member_status, last_update_date, description,
       CASE WHEN NOT EXISTS (SELECT 1 FROM cols WHERE column_name = 'company' AND (gone OR seq <= changed)) THEN company END AS company
FROM newest
