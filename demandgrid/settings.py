"""Domain constants for demand forecasting."""

# Days used for model training and validation.
TRAINING_DAY = 48
VALIDATION_DAY = 49

# Fraction of observations held out for validation when either day is missing.
VALIDATION_FRACTION = 0.2

# Rows sampled from each split for a quick trial run of the training job.
TRIAL_TRAINING_ROWS = 10_000
TRIAL_VALIDATION_ROWS = 2_000

SEED = 42

# First and last hour of each rush period, both inclusive.
MORNING_RUSH_HOURS = (8, 11)
EVENING_RUSH_HOURS = (17, 20)

# Documented categories, encoded by position. Any other value maps to the next index.
ROAD_TYPES = ("Residential", "Street", "Highway")
WEATHER_TYPES = ("Sunny", "Foggy", "Rainy", "Snowy")
UNKNOWN = "Unknown"

# Fallbacks for unparseable values and for the statistics of an empty training set.
DEFAULT_HOUR = 12
DEFAULT_MINUTE = 0
DEFAULT_LATITUDE = 12.9716
DEFAULT_LONGITUDE = 77.5946
DEFAULT_TEMPERATURE = 16.4
DEFAULT_DEMAND = 0.0939
DEFAULT_ROAD_TYPE = "Residential"
DEFAULT_WEATHER = "Sunny"

# Weight, in rows, given to the global mean when smoothing a location's mean demand.
SMOOTHING_WEIGHT = 10

# Lower bounds of the moderate and high demand bands.
MODERATE_DEMAND_THRESHOLD = 0.05
HIGH_DEMAND_THRESHOLD = 0.15
