"""scorekit: binary-outcome modelling on Spark.

Prepare a wide labelled table, screen its features (exact equal-frequency
bins, KS, WOE, IV), measure drift (PSI), train and apply gradient-boosted
trees, and evaluate and tune them.  Every step is a DataFrame operation,
so the work is partitioned and shuffled by Spark rather than collected
into one process.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
