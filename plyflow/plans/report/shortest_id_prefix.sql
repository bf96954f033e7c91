WITH games AS (
    SELECT DISTINCT game_id, lower(game_id) AS lower_id FROM sheet_rows WHERE game_id <> ''
), prefixes AS (
    SELECT game_id, lower_id, left(lower_id, unnest(generate_series(1, length(lower_id)))) AS prefix FROM games
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY prefix) AS n_matches FROM prefixes
)
SELECT game_id, prefix, n_matches = 1 AS is_unique, n_matches
FROM counted
WHERE n_matches = 1 OR prefix = lower_id
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY length(prefix)) = 1
