SELECT applicant_id, application_year, fit_or_predict
FROM applicants
WHERE cohort IN ('regular', 'early') AND fit_or_predict IN ('fit', 'predict')
