"""DataFrame-to-DataFrame operators: preparation, histograms, exact ranks,
binning, feature analysis, drift, metrics, folds and boosted trees."""
