"""Exact Jaccard similarity self-join of documents on their word shingles.

``shingles`` converts each text to a set and a count vector, ``buckets`` assigns sets to buckets so
that every similar pair shares one, ``rtree`` generates candidate pairs within each bucket, and
``join`` verifies the candidates and groups them into connected components.
"""
