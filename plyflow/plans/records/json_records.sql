-- One row per record of the JSON lines; a line that holds no records properly gives one null record.
WITH parsed AS (
    SELECT line_no, CASE WHEN json_valid(line_text) THEN line_text END::JSON AS j
    FROM record_lines
    WHERE regexp_matches(line_text, '[^\s\v]')
), listed AS (
    SELECT line_no, CASE WHEN json_type(j) = 'ARRAY' THEN json_extract(j, '$[*]') ELSE [j] END AS items
    FROM parsed
)
SELECT line_no,
       unnest(CASE WHEN len(list_filter(items, lambda v: json_type(v) = 'OBJECT')) = len(items)
                   THEN items ELSE [NULL::JSON] END) AS record
FROM listed
