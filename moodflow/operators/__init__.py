"""Relational operators: labels, dictionaries, weights, the model and windows."""
