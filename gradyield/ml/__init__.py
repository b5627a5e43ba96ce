"""Models that impute missing feed values, trained with MLlib and evaluated on a holdout set."""
