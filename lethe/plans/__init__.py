"""Whole jobs assembled from operators: the cascade purge, request runs and code releases."""
