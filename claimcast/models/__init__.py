"""Training, validation, tuning and persistence of allowance classifiers."""
