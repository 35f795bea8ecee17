"""Local explanations of random forest scores, computed for a whole DataFrame at once.

Implements LIME (Ribeiro, Singh and Guestrin, "Why Should I Trust You?", KDD 2016): score random
neighbours of a row, then fit a linear surrogate model to them, weighted by proximity to the row.
"""
