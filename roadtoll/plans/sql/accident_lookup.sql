SELECT DISTINCT num_acc, ct, max_severity
FROM build_details
WHERE num_acc IN (201900000001, 201900000002, 201900000003, 201900000004,
                  201900000166, 201900000181, 201900000414, 201900000463)
