-- Every message with its kind and typed fields. Only a JSON string starts with a quote.
WITH parsed AS (
    SELECT feed_id, seq,
           CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END::JSON AS j
    FROM feed_messages
), fields AS (
    SELECT feed_id, seq, j, json_keys(j) AS keys,
           list_transform(
               json_extract(j, ['$.id', '$.game_id', '$.status.name', '$.winner', '$.players.white.user.name',
                                '$.players.black.user.name', '$.fen', '$.lm']),
               lambda v: CASE WHEN starts_with(v::VARCHAR, '"') THEN v ->> '$' END) AS texts,
           list_transform(
               json_extract(j, ['$.players.white.rating', '$.players.black.rating']),
               lambda v: CASE WHEN regexp_full_match(v::VARCHAR, '-?\d+') THEN TRY_CAST(v AS INTEGER) END) AS ratings,
           list_transform(
               json_extract_string(j, ['$.wc', '$.bc']),
               lambda v: CASE WHEN regexp_full_match(v, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                               AND isfinite(TRY_CAST(v AS DOUBLE)) THEN TRY_CAST(v AS DOUBLE) END) AS clocks
    FROM parsed
)
SELECT feed_id, seq,
       CASE WHEN j IS NULL THEN 'malformed'
            WHEN list_contains(keys, 'id') THEN 'header'
            WHEN list_has_all(keys, ['fen', 'lm']) THEN 'move'
            ELSE 'other' END AS kind,
       texts[1] AS id, texts[2] AS game_id, texts[3] AS status, texts[4] AS winner,
       texts[5] AS white_player, ratings[1] AS white_rating, texts[6] AS black_player, ratings[2] AS black_rating,
       texts[7] AS fen, texts[8] AS lm, clocks[1] AS wc, clocks[2] AS bc
FROM fields
