"""Default site settings, used as keyword argument defaults."""

# Model hyperparameters.
RANK = 8
CANDIDATE_RANKS = (4, 8, 12)
ITERATIONS = 10
REGULARISATION = 0.1
CANDIDATE_REGULARISATIONS = (0.05, 0.1, 0.2)
FIT_SEED = 5

# Split weights for rank tuning and for holdout evaluation of the selected rank.
TUNING_WEIGHTS = {"train": 0.6, "validation": 0.2, "test": 0.2}
HOLDOUT_WEIGHTS = {"train": 0.7, "test": 0.3}
SPLIT_SEED = 0

# Minimum number of ratings for a movie to be eligible for recommendation.
MIN_RATINGS = 25

# Result sizes: recommendations stored and displayed per user, titles per search, words per report.
NUM_RECOMMENDATIONS = 25
NUM_DISPLAYED_RECOMMENDATIONS = 10
MAX_SEARCH_RESULTS = 10
NUM_TOP_WORDS = 10

# The account shared by anonymous visitors, and its initial profile (movie id: stars).
ANONYMOUS_USER_ID = 0
STARTER_PROFILE = {
    1: 8,
    16: 7,
    25: 8,
    32: 9,
    50: 8,
    260: 9,
    296: 7,
    335: 4,
    379: 3,
    858: 10,
}
