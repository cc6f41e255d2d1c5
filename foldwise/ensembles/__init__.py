"""Train multiple models on shared folds and ensemble them using their out-of-fold predictions."""
