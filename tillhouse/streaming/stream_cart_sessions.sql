WITH activity AS (
    SELECT if(op = 'DELETE', old_customerid, new_customerid) AS customerid, ts, op
    FROM changes
    WHERE table_name = 'cartlines'
),
pauses AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY customerid ORDER BY ts) + INTERVAL 30 MINUTE AS paused
    FROM activity
),
visits AS (
    SELECT *, count(*) FILTER (paused) OVER (PARTITION BY customerid ORDER BY ts) AS visit
    FROM pauses
)
SELECT
    customerid,
    min(ts) AS session_start,
    max(ts) AS session_end,
    count(*) FILTER (op = 'INSERT') AS added,
    count(*) FILTER (op = 'UPDATE') AS edited,
    count(*) FILTER (op = 'DELETE') AS removed
FROM visits
GROUP BY customerid, visit
