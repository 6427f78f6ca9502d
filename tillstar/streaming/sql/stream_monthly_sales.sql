-- uses: accepted_messages
SELECT year(sale_date)::INT AS year_num, month(sale_date)::INT AS month_num,
       count(*) AS sales_count,
       sum(total_amount)::DECIMAL(22, 2) AS total_revenue
FROM accepted_messages
GROUP BY ALL
