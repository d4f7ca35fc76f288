"""Rule presets for customer professions.

Both tables ship as defaults; every operator that uses them accepts any mapping.
"""

from __future__ import annotations

# Profession synonyms: a whole, case-sensitive profession value on the left is
# replaced by the standard value on the right.
PROFESSION_SYNONYMS: dict[str, str] = {
    "Actor": "Stars",
    "Artist": "Stars",
    "Cine stars": "Stars",
    "Serial Actors": "Stars",
    "Reporter": "Media person",
    "Musician": "Instrumentist",
}

# Profession categories: a trimmed profession listed here maps to its category;
# every other value maps to DEFAULT_CATEGORY.
PROFESSION_CATEGORIES: dict[str, list[str]] = {
    "Government": ["Police officer", "Politician", "Judge"],
    "Worker": ["Automotive mechanic", "Economist", "Loan officer"],
    "Medical": ["Psychologist", "Veterinarian", "Doctor"],
    "Engineering": ["Civil engineer", "Computer hardware engineer", "Engineering technician"],
}
DEFAULT_CATEGORY = "Others"

# Value a missing profession takes during cleansing.
UNKNOWN_PROFESSION = "UNKNOWN"

# Tag that enrichment adds to every customer row.
CUSTOMER_TAG = "CustInfo"

# Domain of derived customer e-mail addresses.
EMAIL_DOMAIN = "example.com"
