-- Present rows after the whole feed: each id's highest-seq change, unless a delete.
SELECT id, nickname, custom_name, openid, subscribe_time, sex, language, country, city, phone,
       email, address, is_member, member_status, last_update_date, description, company
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn
      FROM (SELECT DISTINCT * FROM profile_changes) c) ranked
WHERE rn = 1 AND op <> 'D'
