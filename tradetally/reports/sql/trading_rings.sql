WITH RECURSIVE sales AS ${transfers}, arrows AS (
    SELECT seller, buyer FROM sales GROUP BY ALL HAVING count(DISTINCT ts) >= 3
), paths AS (
    SELECT seller AS origin, buyer AS target FROM arrows
    UNION
    SELECT origin, buyer FROM paths JOIN arrows ON seller = target
), members AS (
    SELECT there.origin AS user_id, min(there.target) AS ring_id, count(*) AS ring_size
    FROM paths AS there JOIN paths AS back ON back.origin = there.target AND back.target = there.origin
    GROUP BY there.origin
), volumes AS (
    SELECT buying.ring_id, sum(usd_value) AS ring_volume_usd
    FROM sales
    JOIN members AS buying ON buying.user_id = buyer
    JOIN members AS selling ON selling.user_id = seller AND selling.ring_id = buying.ring_id
    GROUP BY ALL
)
SELECT user_id, ring_id, ring_size, ring_volume_usd FROM members JOIN volumes USING (ring_id)
