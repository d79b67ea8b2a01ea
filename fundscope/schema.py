"""Names shared by the jobs: expense categories, covariates and panel columns."""

from __future__ import annotations

# The 12 expense categories of the ledger and of the workbook expense sheets.
CATEGORIES = [
    "inpatient", "maternity", "capitation", "dental", "physiotherapy", "lab_tests",
    "medicines", "prosthetics", "emergency", "patient_transport", "external_care", "other",
]

# The 11 numeric columns of a coverage return, in table order.
COVARIATES = [
    "population", "active_population", "employed_population", "insured",
    "pensioners_general", "pensioners_civil", "pensioners_total", "mean_salary",
    "coverage_employed", "coverage_resident", "beneficiaries",
]
COVARIATE_TYPES = {
    "population": "double", "active_population": "double", "employed_population": "double",
    "insured": "bigint", "pensioners_general": "bigint", "pensioners_civil": "bigint",
    "pensioners_total": "bigint", "mean_salary": "bigint", "coverage_employed": "double",
    "coverage_resident": "double", "beneficiaries": "bigint",
}

# The 11 numeric columns of a workbook coverage sheet (columns 2 to 12), as
# cleaned header names.
SHEET_COVARIATES = [
    "population", "active_population", "employed_population", "insured",
    "pensioners_general", "pensioners_civil", "pensioners_total", "mean_salary_insured",
    "coverage_employed", "coverage_resident", "beneficiaries",
]

EXPENSE_COLUMNS = [f"exp_{c}" for c in CATEGORIES]
TOTAL = "total_expense"

# Numeric variables of the yearly panel: 12 categories, the total, 11 covariates.
PANEL_VARIABLES = EXPENSE_COLUMNS + [TOTAL] + COVARIATES
PANEL_COLUMNS = ["fund_id", "year"] + PANEL_VARIABLES
PANEL_TYPES = {"fund_id": "bigint", "year": "int",
               **{c: "double" for c in EXPENSE_COLUMNS}, TOTAL: "double", **COVARIATE_TYPES}

# Drivers used for growth projection and the differenced regressions.
FORECAST_DRIVERS = ["insured", "employed_population", "pensioners_general"]
# Features of the per-fund model comparison.
MODEL_FEATURES = ["population", "insured", "beneficiaries", "mean_salary"]
# Head-count regressors checked for collinearity.
VIF_REGRESSORS = ["insured", "beneficiaries", "pensioners_general", "pensioners_civil"]
# Variables of the normality and stationarity study.
STUDY_VARIABLES = [
    "total_expense", "insured", "employed_population", "pensioners_general",
    "pensioners_civil", "beneficiaries", "mean_salary", "population",
]

# Indicator codes of the statistics API and the panel names they take.
INDICATOR_COLUMNS = {
    "ECO.GDP.NOM.USD": "gdp_usd",
    "ECO.GDP.REAL.GROWTH": "gdp_growth",
    "ECO.CPI.INFL.RATE": "inflation",
}
GDP_CODE = "ECO.GDP.NOM.USD"
