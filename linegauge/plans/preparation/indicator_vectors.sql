-- Each row of `split_rows` with the indicators of its line and shift.
WITH vectors AS (
    SELECT column_name, category, [(slot = category_index)::DOUBLE FOR slot IN range(unseen_index + 1)] AS vector
    FROM {{category_numbers}}
)
SELECT split_rows.*, lines.vector AS line_vector, shifts.vector AS shift_vector
FROM split_rows
JOIN vectors AS lines ON lines.column_name = 'line_id' AND lines.category = line_id
JOIN vectors AS shifts ON shifts.column_name = 'shift' AND shifts.category = shift
