"""Constants shared by the jobs: defaults that fix what the pipeline computes."""

# Seed of every deterministic draw (sampling, splits, hashes, negatives).
SEED = 42

# The last day of the impression log; earlier days train, this day tests, later days drop.
TEST_DAY = 20170513

# Fraction of impressions kept by the local sample.
SAMPLE_FRACTION = 0.1

# Share of rows that goes to the test side of the stratified split.
TEST_SIZE = 0.2

# Number of buckets of the stable id hashes.
HASH_BUCKETS = 1000

# Action tags counted by the behaviour profile; other spellings count only in the total.
BEHAVIOR_TAGS = ("ipv", "cart", "fav", "buy")

# User attribute codes of the user dimension.
USER_CODES = (
    "cms_segid", "cms_group_id", "final_gender_code", "age_level", "pvalue_level",
    "shopping_level", "occupation", "new_user_class_level",
)

# Ad attribute codes of the ad dimension.
AD_CODES = ("cate_id", "campaign_id", "customer_id", "brand")

# Categorical features of the compact feature set, in vocabulary order.
COMPACT_CATEGORICALS = (
    "cms_segid", "final_gender_code", "age_level", "pvalue_level", "cate_id", "brand", "age_gender",
)

# Numeric candidates of the compact feature set, in selection order.
COMPACT_NUMERICS = ("price_robust", "user_click_count", "user_click_rate", "user_avg_price")

# Categorical features of the wide feature set. Ids with many values enter as their hashes, which bounds the vocabulary.
WIDE_CATEGORICALS = (
    "user_id_hash", "cms_segid", "cms_group_id", "final_gender_code", "age_level", "pvalue_level",
    "shopping_level", "occupation", "new_user_class_level", "adgroup_id_hash", "cate_id",
    "campaign_id_hash", "customer_id_hash", "brand", "pid", "age_gender", "cate_brand",
)

# Inputs of the two towers.
USER_TOWER_SPARSE = ("cms_segid", "final_gender_code", "age_level", "pvalue_level", "age_gender")
ITEM_TOWER_SPARSE = ("cate_id", "brand")
ITEM_TOWER_DENSE = ("price_robust",)

# Binary digits of the category id that the item tower reads beside its embedding.
CATEGORY_DIGITS = 16

# Share of train rows that choose the training epoch.
VALIDATION_SHARE = 0.2

# Negative sampling defaults.
SIMILARITY_THRESHOLD = 0.7
TOP_K = 1000
POPULARITY_BAND = (0.5, 2.0)
SIMILARITY_WEIGHT = 0.7

# Adaptive negative ratio controller.
RATIO_INITIAL = 4.0
RATIO_MIN = 1.0
RATIO_MAX = 10.0
RATIO_STEP = 0.1
RATIO_IMPROVEMENT = 0.02

# Early stopping of the trainer.
EARLY_STOP_PATIENCE = 5
MAX_EPOCHS = 30

# Sequence length of the behaviour sequences.
SEQUENCE_LENGTH = 50
