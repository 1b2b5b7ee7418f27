-- The exact columns of language_model_scores, for unique ids. A single space stands for the end mark.
WITH tokens AS (
    SELECT doc_id, crc32(doc_id::VARCHAR) % 10 = 0 AS held_out,
        unnest(list_append(regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'), ' ')) AS token
    FROM documents
),
counts AS (SELECT token, count(*) AS times FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT sum(times)::BIGINT AS train_tokens, count(*) AS types FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(times) AS n_known, train_tokens,
    sum(log10((coalesce(times, 0) + 0.1::DOUBLE) / (train_tokens + 0.1::DOUBLE * (types + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY ALL
