"""Statistical models of the holdings history. Fitting and scoring both run on Spark."""
