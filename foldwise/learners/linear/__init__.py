"""Linear learners, which model the log odds as a weighted sum of the features."""
