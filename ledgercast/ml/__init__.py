"""Spark ML stages for feature engineering, feature selection and model search, and bundles that combine them."""
