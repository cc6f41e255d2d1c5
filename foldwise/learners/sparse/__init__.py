"""Penalised logistic regression with one term per level of categorical columns whose cardinality grows with the table."""
