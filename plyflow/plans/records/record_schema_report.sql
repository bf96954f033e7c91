-- uses: json_records
WITH RECURSIVE records AS MATERIALIZED (
    SELECT row_number() OVER () AS record_no, * FROM json_records WHERE record IS NOT NULL
), fields AS (
    SELECT record_no, line_no, NULL::VARCHAR AS path, record AS content FROM records
    UNION ALL
    SELECT record_no, line_no, concat_ws('.', path, unnest(json_keys(content))), unnest(json_extract(content, '$.*'))
    FROM fields
    WHERE json_type(content) = 'OBJECT'
)
SELECT path,
       CASE coalesce(json_type(content), 'NULL')
           WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
           WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
       count(DISTINCT record_no) AS n_records,
       count(DISTINCT record_no) / (SELECT count(*) FROM records) AS share,
       min(line_no) AS first_line
FROM fields
WHERE path IS NOT NULL
GROUP BY 1, 2
