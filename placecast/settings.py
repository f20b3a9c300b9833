"""Default experiment settings. Functions take them as arguments, so a job can override any of them."""

# Random seed for all splits, folds and resampling.
SEED = 20583761

HOLDOUT_FRACTION = 0.15
NUM_FOLDS = 3

RIDGE_PENALTY = 0.15

# Tree hyperparameters. Tuples list the candidate values for cross-validation, simplest first.
MAX_BINS = 100
TREE_DEPTHS = (14, 15)
FOREST_TREES = 24
FOREST_DEPTH = 10
FOREST_BINS = (50, 100)
BOOSTED_TREES = 20
BOOSTED_DEPTHS = (4, 5)
LEARNING_RATE = 0.1
