"""Price models: the hold-out split, preprocessing, regressors, tuning and evaluation."""
