"""Models trained on sales data. Predictive models train on data before a cutoff and can be evaluated after it."""
