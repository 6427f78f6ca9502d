-- uses: typed_staging
SELECT * FROM typed_staging WHERE NOT has_problem
