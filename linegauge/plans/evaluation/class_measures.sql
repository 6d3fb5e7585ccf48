-- Each class's measures over the table `decisions`, per model version and split.
WITH counts AS (
    SELECT model_version, split, class,
           count(*) FILTER (is_defective = class AND prediction = class) AS correct,
           count(*) FILTER (prediction = class) AS predicted,
           count(*) FILTER (is_defective = class) AS support
    FROM (SELECT *, unnest([0, 1]) AS class FROM decisions WHERE prediction IN (0, 1))
    GROUP BY ALL
)
SELECT *, if(correct = 0, 0, correct / predicted) AS precision, if(correct = 0, 0, correct / support) AS recall,
       if(correct = 0, 0, 2 / (predicted / correct + support / correct)) AS f1
FROM counts
