"""Learner-agnostic fitting, scoring and tuning.

Tuning requires hundreds of fits that differ only in their folds and hyperparameters. These are batched
so that they share each pass over the table instead of scanning it separately.
"""
