"""Item-to-item similarity and recommendations from a sparse user-item matrix.

The matrix is a DataFrame of *entries*: ``user``, ``item`` and ``weight``, one row per user and item.
"""
