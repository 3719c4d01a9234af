"""Constants and default values for the risk model and the planner."""

# Provenance tags of a reading: measured by the grid service, or imputed after a failed fetch.
SOURCE_MEASURED = "NOAA_ERDDAP"
SOURCE_IMPUTED = "mock"

# Sea-surface temperatures (SST), in degrees Celsius.
STRESS_ONSET_SST = 27.0
BLEACHING_SST = 29.0
CRITICAL_SST = 31.0
PLAUSIBLE_SST_RANGE = (-2.0, 40.0)
ZERO_CELSIUS_IN_KELVIN = 273.15

# Latitude-based SST imputation: the value at the equator and the decrease per degree of latitude.
EQUATOR_SST = 28.0
COOLING_PER_DEGREE = 0.1

# Weights of temperature and bleaching risk in the composite risk score.
SST_WEIGHT = 0.4
BLEACHING_WEIGHT = 0.6

# Risk labels with their minimum scores, and the threshold above which a zone is at risk.
RISK_LABELS = (("Critical", 0.5), ("High Risk", 0.1), ("Watch", 0.02))
NORMAL_LABEL = "Normal"
AT_RISK_THRESHOLD = 0.02

# Zones at most this many kilometres apart are neighbours.
NEIGHBOUR_RADIUS_KM = 5.0

# A reading received more than this many hours after its event time is late.
LATE_THRESHOLD_HOURS = 24

# Abbreviations of zone names in charts.
ABBREVIATIONS = {"Great Barrier Reef": "GBR"}

# Defaults for missing planning inputs: budget in USD, cost in USD per km^2, area in km^2.
BUDGET = 500_000
UNIT_COST = 15_000
MAX_AREA = 100

# Objective weight for zones without a positive risk score, so they can still receive leftover budget.
ZERO_RISK_WEIGHT = 0.001

# Solver statuses for a plan or a linear program.
OPTIMAL = "Optimal"
MULTIPLE_OPTIMA = "Optimal (infinite solutions)"
INFEASIBLE = "Infeasible"
UNBOUNDED = "Unbounded"
INVALID = "Invalid"

# Daily schedule: the UTC polling hour and the retry policy for failed steps.
DAILY_POLL_HOUR = 6
STEP_RETRIES = 2
RETRY_DELAY_SECONDS = 300

# NOAA's public gridded SST service.
GRID_URL = "https://coastwatch.pfeg.noaa.gov/erddap/griddap/jplMURSST41.json"

# Request timeout and streaming trigger interval for the live feed, in seconds.
FETCH_TIMEOUT_SECONDS = 10
STREAM_TRIGGER_SECONDS = 60
