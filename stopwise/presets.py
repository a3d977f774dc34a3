"""Constants specific to the travel survey: column names, name patterns and codes.

Patterns are case-insensitive regular expressions that can match anywhere in a column name.
"""

TARGET = "stop_mainmode"
TARGET_KEYWORDS = ("stop", "main", "mode")
STOP_KEY = "stopid"
ROW_NUMBER_COLUMN = "row_idx"
GROUP_KEYS = ("tripid", "persid", "hhid")

DELIVERY_SCHEMA = """
    stopid string, persid string, hh_travdate string, stop_mainmode string, stop_origpurp1 string,
    stop_starthr double, stop_travtime double, stop_network_dist double, hh_hhsize int,
    hh_hhinc string, veh_vehyear string, stop_remark string
"""

# Row index columns added by exports, and columns that regression models treat as identifiers.
INDEX_COLUMN_PATTERNS = ("^row_", "^index$", "unnamed")
ID_COLUMN_PATTERNS = ("id", "index", "record")

# Columns that are empty when no vehicle was used.
VEHICLE_COLUMN_PATTERNS = ("^veh_", "_veh")
VEHICLE_WALK_COLUMN_PATTERNS = ("vehwalktime",)
NO_VEHICLE = "No Vehicle"

# Map each duration column to the components that sum to it, and each departure time column to
# (arrival time column, duration column, minutes per unit).
DURATION_PARTS = {
    "stop_duration": (),
    "trip_duration": ("trip_travtime", "trip_waittime"),
}
DEPARTURE_TIME_INPUTS = {
    "stop_dephr": ("stop_arrhr", "stop_duration", 60),
    "stop_deptime": ("stop_arrtime", "stop_duration", 1),
    "trip_dephr": ("trip_arrhr", "trip_duration", 60),
    "trip_deptime": ("trip_arrtime", "trip_duration", 1),
}

# Sentinel codes for missing responses, and numeric columns where negative values are invalid.
NUMERIC_MISSING_CODES = (-1, -99, -999)
TEXT_MISSING_CODES = ("997", "998", "999", "-1", "-99", "-999")
NON_NEGATIVE_COLUMNS = (
    "age|year|count|_num$|^id|_id$|_no$|dist|duration|time$|travtime|weight|wgt",
)

# Numeric columns that may arrive as strings: vehicle attributes and other non-ID measurements.
NUMERIC_TEXT_COLUMNS = (
    "^veh_.*(year|age|engine|seats)",
    "^(?!veh_|.*id).*(time|dist|weight|wgt|speed)",
)

# Columns whose extreme values are legitimate and are not clipped.
LONG_TAILED_COLUMNS = ("dist", "time", "duration", "fare", "cost", "amount")

# Columns that leak the target: aliases of travel mode, and proxies such as vehicle or ticket data.
LEAKAGE_COLUMNS = ("trip_linkmode", "trip_mode1", "stop_fullmode")
MODE_PROXY_COLUMNS = (
    *VEHICLE_COLUMN_PATTERNS,
    r"^trip_mode\d",
    "^stop_(parkcost|tickettype|fare)$",
)

# Survey metadata that is irrelevant to mode choice.
ADMINISTRATIVE_COLUMNS = (
    "^(trip|pers|hh)id$",
    "(stop|trip|pers)no$",
    "^trip_(start|end)stop$",
    "(start|arr|dep)time$",
    "weight|wgt",
    "_sa1_",
    "^hh_(surveyyear|travdate|returndate|method|interviewer|batch|consent|followup)$",
    "^pers_proxy$",
    "^stop_remark$",
)

FREE_TEXT_COLUMNS = ("stop_remark",)
HIGH_CARDINALITY_COLUMNS = ("persid", "stop_dest_sa1_2016", "stop_destsuburb")

DRIVING_LICENCES = ("Full", "Provisional")
# Trip distance bins, their boundaries in km, and the walking distance threshold for nearby transit.
DISTANCE_BANDS = ("Very_Short", "Short", "Medium", "Long", "Very_Long")
DISTANCE_BREAKS = (1, 5, 15, 50)
NEAR_TRANSIT_KM = 0.8

SVM_FEATURES = (
    "stop_starthr",
    "stop_travtime",
    "stop_origpurp1",
    "pers_agegroup",
    "pers_carlicence",
    "hh_totalvehs",
    "hh_hhinc",
)

EXPLANATION_SAMPLE_SIZE = 1000
PATIENCE_VALUES = (10, 20, 50)
