"""Column names shared by training code, learners and pipeline stages."""

from tickwright.functions.direction import DIRECTION_NAMES

FEATURES = "features"
LABEL = "label"
WEIGHT = "weight"
PROBABILITY = "probability"
# Stages may skip rows where this flag is false, because their output is discarded.
WANTED = "_wanted"
N_CLASSES = len(DIRECTION_NAMES)
