"""Histogram-based gradient-boosted regression trees with squared error loss (Friedman, 2001).

Spark bins the features and aggregates the rows into cells, one per combination of bins. Training
then reads only the cells. MLlib's implementation has no leaf limit, leaf regularization, early
stopping patience or missing value support, and it rescans every row for each level of each tree.

* ``settings``: hyperparameters and the presets used by the jobs
* ``binning``: bin edges and the aggregated cell table
* ``cells``: histograms and errors for the cells in a single task
* ``grid``: histograms and errors via matrix products, for cells that form a dense grid
* ``blocks``: histograms and errors for cells distributed across executors
* ``nodes``: vectorized assignment of rows to tree nodes
* ``trees``: split selection from histograms
* ``training``: training and cross-validation on a summary of a few low-cardinality features
* ``early_stopping``: distributed training on blocks, for any number of features
* ``search``: random hyperparameter search
* ``model``: scoring and feature importance
"""
