"""Model for predicting whether a breach affects a million records or more.

The features have few distinct combinations regardless of the number of breaches, so breaches are
aggregated in a single pass into *cells*: one row per feature combination and label. Imputation,
training and metrics weight each cell by its row count, which is equivalent to using the raw rows.
"""
