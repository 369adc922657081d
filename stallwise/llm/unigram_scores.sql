WITH texts AS (
    SELECT doc_id, held_out, list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'), 'END') AS words
    FROM documents JOIN folds USING (doc_id)
), tokens AS (
    SELECT doc_id, held_out, unnest(words) AS word FROM texts
), counts AS (
    SELECT word, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY word
), totals AS (
    SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS distinct_tokens FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
    sum(log10((coalesce(seen, 0) + 1) / (train_tokens + distinct_tokens + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (word), totals
GROUP BY doc_id, held_out, train_tokens
