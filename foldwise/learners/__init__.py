"""The built-in learners. ``catalog`` lists them by name."""
