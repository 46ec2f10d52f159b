"""MLlib models trained on the warehouse. Predictive models train on data before a cutoff and score the rest."""
