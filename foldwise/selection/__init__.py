"""Feature selection. Each method selects within the cross-validation folds to avoid data leakage in its scores."""
