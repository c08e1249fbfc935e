WITH examples AS (
    SELECT event_id, mega_breach::INTEGER AS label FROM ${stage_breaches}
), classes AS (
    SELECT label, count(*) AS size, sum(count(*)) OVER () AS total, (total + 3) // 4 AS places
    FROM examples
    GROUP BY label
), quotas AS (
    SELECT
        label,
        places * size // total + if(
            row_number() OVER (ORDER BY places * size % total DESC, label) = 1,
            places - sum(places * size // total) OVER (),
            0
        ) AS quota
    FROM classes
)
SELECT
    event_id,
    label,
    if(
        row_number() OVER (PARTITION BY label ORDER BY md5('42:' || event_id), event_id) <= quota,
        'test',
        'train'
    ) AS split_name
FROM examples JOIN quotas USING (label)
