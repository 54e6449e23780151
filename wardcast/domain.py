"""Reference data and business rules for the hospital network."""

from datetime import datetime
from typing import NamedTuple


class Department(NamedTuple):
    """A row of the department dimension."""

    department_id: str
    name: str
    specialty: str
    bed_count: int


# The departments that every hospital reports on.
DEPARTMENTS = (
    Department("ED", "Emergency", "emergency", 40),
    Department("ICU", "Intensive Care", "critical_care", 18),
    Department("MED", "Internal Medicine", "medicine", 60),
    Department("SUR", "Surgery", "surgery", 45),
    Department("PED", "Pediatrics", "pediatrics", 30),
)
DEPARTMENT_IDS = tuple(department.department_id for department in DEPARTMENTS)

# Allowed values for staff and patient attributes.
STAFF_ROLES = ("physician", "nurse", "paramedic", "technician", "admin")
SENIORITIES = ("junior", "mid", "senior")
SEXES = ("F", "M", "O")
AGE_BANDS = ("0-17", "18-39", "40-64", "65-79", "80+")

# A patient pseudonym is a hex SHA-256 digest. Unlike $, \z rejects a trailing line break.
PSEUDONYM_PATTERN = r"^[0-9a-f]{64}\z"

# Date range of the calendar dimension, and therefore the valid date range for facts.
CALENDAR_START = datetime(2024, 1, 1)
CALENDAR_END = datetime(2028, 1, 1)

# Allowed lateness: how far an event may lag its feed's high-water mark and still be loaded.
GRACE_HOURS = 48

# Wait times longer than a day are recording errors and are capped at one day.
MAX_WAIT_MINUTES = 1440.0

# Warning thresholds for dashboards and alerts.
CAPACITY_BREACH_THRESHOLD = 0.85
CAPACITY_CRITICAL_THRESHOLD = 0.95
SURGE_OCCUPANCY = 0.9
WAIT_SPIKE_RATIO = 1.5
SLOW_RESPONSE_MINUTES = 20.0
DRIFT_MAPE_THRESHOLD = 0.15

# Metrics must cross a threshold by more than this, so floating-point error cannot flip the result.
ROUNDING_TOLERANCE = 1e-9

# Model names used in the model registry and the predictions table.
OCCUPANCY_MODEL = "bed_occupancy"
WAIT_MODEL = "er_wait"
AMBULANCE_MODEL = "ambulance_demand"
