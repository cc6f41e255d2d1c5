"""Decision trees, forests and boosted trees, with split criteria that MLlib does not provide."""
