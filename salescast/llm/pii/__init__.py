"""PII detection with a semi-Markov conditional random field (Sarawagi and Cohen, 2004).

``patterns`` matches the four fixed-format entity types. ``segments`` extracts features for
candidate spans, ``crf`` scores them and jointly predicts boundaries and entity types, ``examples``
generates synthetic training data, and ``detection`` applies the pipeline to DataFrames.
"""
