-- Each epoch's mean of its batches' mean focal losses.
WITH entries AS (
    SELECT
        * EXCLUDE (targets, probs),
        (generate_subscripts(targets, 1) - 1)::INT AS place,
        unnest(targets) AS label,
        unnest(probs)::DOUBLE AS prob
    FROM epoch_outputs
),
cells AS (
    SELECT * FROM entries WHERE label IN (0, 1) AND prob BETWEEN 0 AND 1
),
losses AS (
    SELECT
        *,
        if(label = 1, prob, 1 - prob) AS pt,
        least(100, -ln(greatest(pt, 1e-300))) AS plain,
        0.25 * pow(1 - pt, 2) * plain AS focal
    FROM cells
),
batches AS (
    SELECT run_id, phase, epoch_no, count(*) AS n_cells, avg(focal ORDER BY focal) AS loss
    FROM losses
    GROUP BY run_id, phase, epoch_no, batch_id
)
SELECT
    run_id,
    phase,
    epoch_no,
    count(*) AS n_batches,
    sum(n_cells)::BIGINT AS n_cells,
    avg(loss) AS val_loss
FROM batches
GROUP BY run_id, phase, epoch_no
