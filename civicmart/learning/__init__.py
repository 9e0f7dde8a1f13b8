"""Predictive models. Each trains on rows before a cutoff and logs evaluation metrics on the remaining rows."""
