-- The lines that are not blank, with `object` null unless the line is one complete JSON object.
SELECT feed, landed_at, file_name,
       CASE WHEN json_valid(body) THEN if(json_type(body) = 'OBJECT', body::JSON, NULL) END AS object
FROM landing_lines
WHERE regexp_matches(body, '\S')
