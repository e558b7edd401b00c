-- uses: address_owners
reach AS (SELECT addr, min(label) AS cluster FROM reach_rows GROUP BY addr),
SELECT addr, cluster, count(*) OVER (PARTITION BY cluster) AS size FROM reach
