WITH classes AS (
    SELECT injury, count(*) AS support,
           (SELECT count(*) FROM model_rows p WHERE p.max_severity = t.injury) AS predicted,
           count(*) FILTER (max_severity = injury) AS correct
    FROM model_rows t
    GROUP BY injury
), scored AS (
    SELECT *, correct / support AS class_recall,
           if(predicted = 0, 0, correct / predicted) AS class_precision
    FROM classes
)
SELECT *, sum(correct) OVER () / sum(support) OVER () AS weighted_recall,
       sum(class_precision * support) OVER () / sum(support) OVER () AS weighted_precision
FROM scored
