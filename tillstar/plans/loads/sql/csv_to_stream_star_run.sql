-- uses: typed(published_cells), cleaned(typed_published_cells)
-- uses: records(cleaned_typed_published_cells)
SELECT year(sale_date)::INT AS year_num, month(sale_date)::INT AS month_num,
       count(*) AS sales_count,
       sum(total_amount)::DECIMAL(22, 2) AS total_revenue
FROM records_cleaned_typed_published_cells
WHERE NOT has_problem AND item_id IS NOT NULL AND sale_date IS NOT NULL
GROUP BY ALL
