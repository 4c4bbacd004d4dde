SELECT *, unnest(generate_series(1, if(injury = 4, 12, 1)))::INTEGER AS copy_no
FROM model_rows
