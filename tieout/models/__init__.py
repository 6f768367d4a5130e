"""Models trained on past reconciliations, using DataFrame expressions for features and MLlib."""
