-- Outcome of each distinct change given the id's previous change.
SELECT seq, id, op,
       CASE WHEN op = 'I' AND coalesce(prev IN ('I', 'U'), false) THEN 'duplicate_insert'
            WHEN op = 'U' AND NOT coalesce(prev IN ('I', 'U'), false) THEN 'missing_update'
            WHEN op = 'D' AND NOT coalesce(prev IN ('I', 'U'), false) THEN 'missing_delete'
            ELSE 'applied' END AS outcome
FROM (SELECT seq, id, op, lag(op) OVER (PARTITION BY id ORDER BY seq) AS prev
      FROM (SELECT DISTINCT seq, id, op FROM profile_changes) c) p
