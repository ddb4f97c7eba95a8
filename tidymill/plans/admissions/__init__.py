"""Hospital admissions: cleaning, data quality checks, dashboard reports and a risk model."""
