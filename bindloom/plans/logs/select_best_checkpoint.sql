-- Early stopping: a run ends once its best epoch lies three epochs back.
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
),
epochs AS (
    SELECT
        run_id,
        phase,
        epoch_no,
        avg(loss ORDER BY loss) AS val_loss,
        row_number() OVER (PARTITION BY run_id, phase ORDER BY epoch_no) AS step
    FROM batches
    GROUP BY run_id, phase, epoch_no
),
waits AS (
    SELECT
        *,
        step - (min([val_loss, step]) OVER (PARTITION BY run_id, phase ORDER BY step))[2] AS waited
    FROM epochs
),
counted AS (
    SELECT *, min(step) FILTER (waited = 3) OVER (PARTITION BY run_id, phase) AS last_step
    FROM waits
    QUALIFY last_step IS NULL OR step <= last_step
)
SELECT
    run_id,
    phase,
    first(epoch_no ORDER BY val_loss, step) AS best_epoch,
    min(val_loss) AS best_val_loss,
    max(epoch_no) AS last_epoch,
    count(*) AS n_epochs,
    max(last_step) IS NOT NULL AS stopped_early
FROM counted
GROUP BY run_id, phase
