-- Each batch's class frequencies and balanced weights, per label and pooled.
WITH entries AS (
    SELECT
        batch_id,
        unnest([0, 1, 2, -1, -1, -1]) AS label_no,
        unnest([binds[1], binds[2], binds[3], binds[1], binds[2], binds[3]]) AS label
    FROM label_scores
),
frequencies AS (
    SELECT batch_id, label_no, class_no, count(*) FILTER (label = class_no) AS freq
    FROM entries, unnest([0, 1]) AS classes (class_no)
    GROUP BY ALL
)
SELECT *, if(freq = 0, 0, sum(freq) OVER pair / (sum(sqrt(freq)) OVER pair * sqrt(freq))) AS weight
FROM frequencies
WINDOW pair AS (PARTITION BY batch_id, label_no)
