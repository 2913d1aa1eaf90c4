"""Documented label sets and the expressions that normalise raw labels.

Raw tables spell labels loosely (``VIEW``, ``Sports ``, ``Email_Hash``).  Each
normaliser trims, compares without case and returns the documented spelling,
or NULL when the value is not a documented label.  Lookups are literal maps,
which Catalyst folds into a single hash probe per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Content categories of the event tables, in documented order.
CATEGORIES = ["Technology", "Sports", "Entertainment", "News", "Lifestyle", "Finance", "Education"]
# Device types of content events.
DEVICES = ["mobile", "desktop", "tablet", "ctv"]
# Engagement types of content events.
ENGAGEMENT_TYPES = ["view", "click", "share", "like", "comment"]
# Response types of response events.
RESPONSE_TYPES = ["click", "engagement", "conversion", "visit"]
# Identifier types of identity links.
IDENTIFIER_TYPES = ["email_hash", "cookie_id", "mobile_ad_id", "device_id", "ctv_id", "hashed_phone"]
# Ad channels.
CHANNELS = ["email", "social", "display", "video", "ctv"]
# Household income brackets and housing types.
INCOME_BRACKETS = ["<30K", "30-60K", "60-100K", "100-150K", "150K+"]
HOUSING_TYPES = ["house", "apartment", "condo", "other"]
# Person attributes.
GENDERS = ["Male", "Female", "Non-Binary", "Prefer not to say"]
EDUCATION_LEVELS = [
    "Less than High School", "High School", "Some College", "Associate", "Bachelor", "Master", "Doctorate",
]
EMPLOYMENT_STATUSES = [
    "Employed Full-Time", "Employed Part-Time", "Self-Employed", "Unemployed", "Retired", "Student",
]
# Audience segment named after each content category.
SEGMENT_OF_CATEGORY = {
    "Technology": "Tech Enthusiast",
    "Sports": "Sports Fan",
    "News": "News Junkie",
    "Entertainment": "Entertainment Seeker",
    "Education": "Learner",
    "Lifestyle": "Lifestyle Enthusiast",
    "Finance": "Finance",
}
# Segment of a person without categorised events.
NO_CATEGORY_SEGMENT = "Casual User"
# Audience segments a campaign may target by default.
DEFAULT_SEGMENTS = ["Tech Enthusiast", "Sports Fan", "News Junkie", "Entertainment Seeker", "Casual User"]
# Placements offered by each channel.
PLACEMENTS = {
    "email": ["Newsletter", "Promotional", "Transactional"],
    "social": ["Feed", "Story", "Sidebar"],
    "display": ["Banner", "Skyscraper", "Rectangle"],
    "video": ["Pre-roll", "Mid-roll", "Post-roll"],
    "ctv": ["Commercial Break", "Pause Ad", "Overlay"],
}
# Cost of one exposure per channel: CPM / 1000 with CPM email 5, social 10,
# display 15, video 20, ctv 25.
COST_PER_EXPOSURE = {"email": "0.0050", "social": "0.0100", "display": "0.0150", "video": "0.0200", "ctv": "0.0250"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def folded(c: Column | str) -> Column:
    """Trimmed, lower-cased text."""
    return F.lower(F.trim(_col(c)))


def literal_map(pairs: dict) -> Column:
    items = []
    for k, v in pairs.items():
        items.extend([F.lit(k), F.lit(v)])
    return F.create_map(*items)


def canonical(c: Column | str, labels: Sequence[str], aliases: dict | None = None) -> Column:
    """Documented spelling of a label matched trimmed and without case, else NULL."""
    pairs = {label.lower(): label for label in labels}
    if aliases:
        pairs.update({k.lower(): v for k, v in aliases.items()})
    return F.try_element_at(literal_map(pairs), folded(c))


def category(c: Column | str = "content_category") -> Column:
    return canonical(c, CATEGORIES)


def device(c: Column | str = "device_type") -> Column:
    return canonical(c, DEVICES)


def engagement_type(c: Column | str = "engagement_type") -> Column:
    return canonical(c, ENGAGEMENT_TYPES)


def response_type(c: Column | str = "response_type") -> Column:
    """Trimmed, lower-cased response type (unknown types stay as written)."""
    return folded(c)


def is_conversion(c: Column | str = "response_type") -> Column:
    return folded(c) == F.lit("conversion")


def gender(c: Column | str = "gender") -> Column:
    return canonical(c, GENDERS, {"m": "Male", "f": "Female"})


def segment_of(category_col: Column | str) -> Column:
    """Audience segment of a top category; Casual User when there is none."""
    cat = _col(category_col)
    return F.coalesce(F.try_element_at(literal_map(SEGMENT_OF_CATEGORY), cat), cat, F.lit(NO_CATEGORY_SEGMENT))


def _quote(v) -> str:
    return "'" + str(v).replace("\\", "\\\\").replace("'", "\\'") + "'"


def case_sql(expr: str, pairs: dict, default: str = "NULL") -> str:
    """SQL text of a CASE lookup: one expression, built in one call."""
    def lit(v):
        return str(v) if isinstance(v, int) else _quote(v)

    whens = " ".join(f"WHEN {lit(k)} THEN {lit(v)}" for k, v in pairs.items())
    return f"(CASE {expr} {whens} ELSE {default} END)"


def folded_sql(column: str) -> str:
    return f"lower(trim(`{column}`))"


def code_sql(column: str, labels: Sequence[str]) -> str:
    """SQL text of the 1-based position of a label matched trimmed and
    without case, 0 for NULL or unknown values."""
    return case_sql(folded_sql(column), {x.lower(): i for i, x in enumerate(labels, start=1)}, "0")


def canonical_sql(column: str, labels: Sequence[str], aliases: dict | None = None) -> str:
    pairs = {x.lower(): x for x in labels}
    if aliases:
        pairs.update({k.lower(): v for k, v in aliases.items()})
    return case_sql(folded_sql(column), pairs)


def segment_sql(column: str) -> str:
    """SQL text of the segment of a top-category column."""
    return (f"coalesce({case_sql(f'`{column}`', SEGMENT_OF_CATEGORY)}, `{column}`, "
            f"{_quote(NO_CATEGORY_SEGMENT)})")


def label_index(c: Column | str, labels: Sequence[str]) -> Column:
    """1-based position of an already canonical label in ``labels``, 0 when absent."""
    return F.coalesce(F.array_position(F.array(*[F.lit(x) for x in labels]), _col(c)), F.lit(0)).cast("int")
