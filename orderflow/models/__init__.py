"""Models trained on order data. Fitting and scoring both run as Spark jobs."""
