SELECT num_acc, if(left(md5('0:' || num_acc), 4) < 'b333', 'train', 'test') AS side,
       count(*) AS n_rows
FROM usable_rows
GROUP BY num_acc
