"""Feature engineering: lag and rolling features, calendar features, covariates, scaling and imputation."""
