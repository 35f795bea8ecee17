SELECT * FROM zip_census
QUALIFY fips IS NULL OR fips = min(fips) OVER (PARTITION BY zip_code)
