-- All-text workbook rows of 2020-2024, tagged with the year in the file name.
SELECT CAST(regexp_extract(source_file, 'all_data_M_([0-9]{4})\.xlsx', 1) AS BIGINT) AS year,
    source_file, AREA, AREA_TITLE, AREA_TYPE, PRIM_STATE, NAICS, NAICS_TITLE, I_GROUP, OWN_CODE,
    OCC_CODE, OCC_TITLE, O_GROUP, TOT_EMP, EMP_PRSE, JOBS_1000, LOC_QUOTIENT, PCT_TOTAL, H_MEAN,
    A_MEAN, MEAN_PRSE, H_PCT10, H_PCT25, H_MEDIAN, H_PCT75, H_PCT90, A_PCT10, A_PCT25, A_MEDIAN,
    A_PCT75, A_PCT90, ANNUAL, HOURLY
FROM wage_estimates
WHERE source_file IN ('all_data_M_2020.xlsx', 'all_data_M_2021.xlsx', 'all_data_M_2022.xlsx',
                      'all_data_M_2023.xlsx', 'all_data_M_2024.xlsx')
