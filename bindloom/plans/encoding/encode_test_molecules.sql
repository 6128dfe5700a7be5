-- Every test row as token ids with a padding mask.
WITH tokenized AS (
    SELECT *, regexp_extract_all(
        coalesce(molecule_smiles, ''),
        '\[[^\]]+\]|Br?|Cl?|%[0-9]{2}|[NOSPFIbcnosp0-9().=#+\\/:~@?>*$-]'
    ) AS tokens
    FROM library_test
),
entries AS (
    SELECT * FROM (VALUES ('[PAD]', 0), ('[MASK]', 1), ('[UNK]', 2)) AS special (token, token_id)
    UNION ALL
    SELECT
        regexp_replace(line_text, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'),
        (2 + row_number() OVER (ORDER BY line_no))::INT
    FROM vocab_lines
),
vocabulary AS (
    SELECT map(list(token), list(token_id)) AS ids
    FROM (SELECT token, max(token_id) AS token_id FROM entries GROUP BY token)
)
SELECT
    id,
    list_resize([coalesce(ids[token], 2) FOR token IN tokens], 128, 0) AS token_ids,
    [token_id = 0 FOR token_id IN token_ids] AS padding_mask,
    greatest(len(tokens) - 128, 0)::INT AS n_cut
FROM tokenized, vocabulary
