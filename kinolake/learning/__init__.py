"""Models that impute missing catalogue values. Model size is independent of training set size."""
