"""Preprocessing transforms that are fitted on one DataFrame and can be applied to any other with ``transform(df)``."""
