-- The logged token ids as text, with and without the hidden tokens.
WITH entries AS (
    SELECT * FROM (VALUES ('[PAD]', 0), ('[MASK]', 1), ('[UNK]', 2)) AS special (token, token_id)
    UNION ALL
    SELECT
        regexp_replace(line_text, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'),
        (2 + row_number() OVER (ORDER BY line_no))::INT
    FROM vocab_lines
),
positions AS (
    SELECT
        sample_id,
        generate_subscripts(token_ids, 1) AS place,
        unnest(token_ids) AS token_id,
        unnest(targets) AS target
    FROM token_scores
),
readings AS (
    SELECT *, if(token_id = 0, '', coalesce(token, '[UNK]')) AS reading
    FROM positions LEFT JOIN entries USING (token_id)
)
SELECT
    sample_id,
    string_agg(reading, '' ORDER BY place) AS smiles,
    string_agg(if(target <> -1, '[MASK]', reading), '' ORDER BY place) AS masked_smiles
FROM readings
GROUP BY sample_id
