"""A weakly supervised quality classifier that needs no manual labels (Ratner et al., 2016).

``labellers`` are heuristics that vote on each document, ``label_model`` estimates their accuracies
from their agreement, and ``scorer`` trains a linear model on the resulting probabilistic labels.
"""
