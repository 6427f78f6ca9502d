-- uses: typed_staging
SELECT row_number() OVER (ORDER BY full_date) AS calendar_id, full_date,
       day(full_date)::INT AS day_num, month(full_date)::INT AS month_num,
       year(full_date)::INT AS year_num, quarter(full_date)::INT AS quarter_num
FROM (SELECT DISTINCT sale_date AS full_date FROM typed_staging WHERE sale_date IS NOT NULL)
