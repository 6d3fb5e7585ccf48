-- Each row of `records` with its split under the windows of the first dataset version.
SELECT *, CASE WHEN timestamp < '2019-12-31' THEN 'unused'
               WHEN timestamp < '2023-01-01' THEN 'train'
               WHEN timestamp < '2024-01-01' THEN 'validation'
               ELSE 'test' END AS split
FROM records
