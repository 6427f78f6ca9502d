-- uses: dim_buyer_build
SELECT *, false AS is_new FROM ref_buyer
UNION ALL
SELECT *, true FROM dim_buyer_build ANTI JOIN ref_buyer USING (buyer_id)
