WITH counties AS (
    -- Rows compare field by field, with NaN after all numbers and null after that.
    SELECT unnest(min(county)) FROM zip_census AS county GROUP BY county.zip_code
)
SELECT as_of_date, internal_user_id, counties.* EXCLUDE (zip_code)
FROM ({{delivery_defaults}}) AS home JOIN counties ON home.zip_code[1:5] = counties.zip_code
