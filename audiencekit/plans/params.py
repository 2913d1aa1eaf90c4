"""Generation parameters, their defaults and validation.

One parameter set drives every generator; ``from_config`` also accepts the
alternative spellings used by form-style configs.  ``validate`` runs before
any Spark work and raises ``ValueError`` listing every problem.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, field, fields, replace
from datetime import date, datetime, timezone

from audiencekit.functions.timeutil import DEFAULT_AS_OF


@dataclass(frozen=True)
class GenerationParams:
    seed: int = 42
    num_households: int = 10_000
    as_of: datetime = DEFAULT_AS_OF
    # Household size: normal, rounded and clamped to 1-10.
    size_mean: float = 2.5
    size_std: float = 1.2
    income_weights: dict = field(default_factory=lambda: {
        "<30K": 0.20, "30-60K": 0.30, "60-100K": 0.25, "100-150K": 0.15, "150K+": 0.10})
    housing_weights: dict = field(default_factory=lambda: {
        "house": 0.60, "apartment": 0.25, "condo": 0.10, "other": 0.05})
    location_distribution: dict | None = None
    # People.
    age_min: int = 18
    age_max: int = 85
    gender_weights: dict = field(default_factory=lambda: {
        "Male": 0.48, "Female": 0.48, "Non-Binary": 0.03, "Prefer not to say": 0.01})
    education_weights: dict = field(default_factory=lambda: {
        "Less than High School": 0.12, "High School": 0.28, "Some College": 0.21, "Associate": 0.06,
        "Bachelor": 0.20, "Master": 0.10, "Doctorate": 0.03})
    employment_weights: dict = field(default_factory=lambda: {
        "Employed Full-Time": 0.55, "Employed Part-Time": 0.12, "Self-Employed": 0.08, "Unemployed": 0.05,
        "Retired": 0.15, "Student": 0.05})
    # Identifiers: count uniform around the mean, clamped to 2-15; type weights are relative.
    identifiers_mean: float = 4.0
    identifiers_std: float = 2.0
    identifier_type_weights: dict = field(default_factory=lambda: {
        "email_hash": 0.6, "cookie_id": 0.9, "mobile_ad_id": 0.8, "device_id": 0.7, "ctv_id": 0.4,
        "hashed_phone": 0.3})
    # Content events.
    events_mean: float = 50.0
    events_std: float = 20.0
    event_type_weights: dict = field(default_factory=lambda: {
        "view": 0.70, "click": 0.20, "share": 0.05, "like": 0.04, "comment": 0.01})
    category_weights: dict = field(default_factory=lambda: {
        "Technology": 0.25, "Sports": 0.20, "Entertainment": 0.20, "News": 0.15, "Lifestyle": 0.10,
        "Finance": 0.10})
    device_weights: dict = field(default_factory=lambda: {
        "mobile": 0.50, "desktop": 0.25, "tablet": 0.10, "ctv": 0.15})
    duration_min: int = 10
    duration_max: int = 3600
    time_period_days: int = 30
    temporal_pattern: str = "daily"
    preference_probability: float = 0.7
    # Audience.
    thresholds: tuple = (10.0, 2.0, 0.5)
    # Campaigns.
    num_campaigns: int = 10
    campaign_min_days: int = 14
    campaign_max_days: int = 90
    campaign_base_date: date = date(2024, 4, 1)
    channels: tuple = ("email", "social", "display")
    segments: tuple = ("Tech Enthusiast", "Sports Fan", "News Junkie", "Entertainment Seeker", "Casual User")
    channel_count_weights: tuple = (0.3, 0.4, 0.3)
    goal_weights: dict = field(default_factory=lambda: {
        "awareness": 0.3, "consideration": 0.4, "conversion": 0.3})
    reach: float = 0.30
    targeting: str = "segment"
    frequency_weights: tuple = (0.5, 0.3, 0.15, 0.05)
    # Responses.
    response_rate: float = 0.05
    response_type_weights: dict = field(default_factory=lambda: {
        "click": 0.60, "engagement": 0.25, "conversion": 0.10, "visit": 0.05})
    delay_band_weights: tuple = (0.7, 0.2, 0.1)
    attribution_weights: dict = field(default_factory=lambda: {
        "first_touch": 0.3, "last_touch": 0.4, "linear": 0.2, "time_decay": 0.1})

    def with_(self, **kw) -> "GenerationParams":
        return replace(self, **kw)

    def to_dict(self) -> dict:
        d = asdict(self)
        d["as_of"] = self.as_of.isoformat()
        d["campaign_base_date"] = self.campaign_base_date.isoformat()
        return d


# Alternative spellings accepted by ``from_config``.
ALIASES = {
    "identifier_type_distribution": "identifier_type_weights",
    "events_per_person": "events_mean",
    "num_events_per_person": "events_mean",
    "engagement_types": "event_type_weights",
    "event_types": "event_type_weights",
    "content_categories": "category_weights",
    "exposure_rate": "reach",
    "reach_percentage": "reach",
    "income_brackets": "income_weights",
    "gender_distribution": "gender_weights",
    "education_distribution": "education_weights",
    "employment_distribution": "employment_weights",
}


# Settings given as a pair of values: the parameters that each value sets.
PAIRS = {
    "size_distribution": {"mean": "size_mean", "std_dev": "size_std"},
    "age_range": {"min": "age_min", "max": "age_max"},
    "num_events_per_person": {"mean": "events_mean", "std_dev": "events_std"},
    "duration_range": {"min": "duration_min", "max": "duration_max"},
    "campaign_duration_days": {"min": "campaign_min_days", "max": "campaign_max_days"},
    "identity_mappings": {"mean": "identifiers_mean", "std_dev": "identifiers_std"},
}
# Sections whose settings are read as if they stood at the top.
SECTIONS = ("household_config", "demographics_config", "engagement_config", "audience_config", "campaign_config")
# Settings that say where a run writes or how profiles are scored, not what is generated.
NOT_GENERATED = {"catalog_name", "schema_name", "incremental", "affinity_threshold", "behavioral_classifications",
                 "recency_weight", "frequency_weight"}


def _pair(setting: str, values: dict) -> dict:
    """Parameters of a setting like {"min": 18, "max": 85}; a range of counts also gives a mean."""
    names = PAIRS[setting]
    if set(values) == {"min", "max"} and "mean" in names:
        values = {"mean": (values["min"] + values["max"]) / 2, "std_dev": (values["max"] - values["min"]) / 2}
    if unknown := set(values) - set(names):
        raise ValueError(f"unknown values of {setting}: {', '.join(sorted(unknown))}")
    return {names[k]: v for k, v in values.items()}


def from_config(config: dict | None) -> GenerationParams:
    """Parameters from a config, flat or in sections; raises ``ValueError`` for unknown settings.

    Empty maps and lists, and None, leave the default.
    """
    flat: dict = {}
    for k, v in (config or {}).items():
        flat |= (v or {}) if k in SECTIONS else {k: v}
    kw: dict = {}
    for k, v in flat.items():
        if k in NOT_GENERATED or v is None or v in ({}, []):
            continue
        if k in PAIRS and isinstance(v, dict):
            kw |= _pair(k, v)
            continue
        key = ALIASES.get(k, k)
        if key == "conversion_rate":  # the share of conversions; the other types keep their proportions
            types = GenerationParams().response_type_weights
            rest = sum(types.values()) - types["conversion"]
            kw["response_type_weights"] = {t: v if t == "conversion" else w * (1 - v) / rest for t, w in types.items()}
            continue
        if isinstance(v, list) and key.endswith("_weights") and all(isinstance(x, str) for x in v):
            v = {x: 1.0 / len(v) for x in v}
        if key == "as_of" and isinstance(v, str):
            v = datetime.fromisoformat(v)
            if v.tzinfo is None:
                v = v.replace(tzinfo=timezone.utc)
        kw[key] = tuple(v) if isinstance(v, list) else v
    if unknown := set(kw) - {f.name for f in fields(GenerationParams)}:
        raise ValueError(f"unknown settings: {', '.join(sorted(unknown))}")
    return GenerationParams(**kw)


def _sum_ok(w: dict | None) -> bool:
    return bool(w) and 0.99 <= sum(w.values()) <= 1.01 and all(x >= 0 for x in w.values())


def validate(p: GenerationParams) -> GenerationParams:
    errors = []
    if p.num_households < 1:
        errors.append("num_households must be at least 1")
    if not (0 <= p.seed <= 2**31 - 1):
        errors.append("seed must be in 0 to 2^31-1")
    for name in ("income_weights", "housing_weights", "gender_weights", "education_weights",
                 "employment_weights", "event_type_weights", "category_weights", "device_weights",
                 "goal_weights", "response_type_weights", "attribution_weights"):
        if not _sum_ok(getattr(p, name)):
            errors.append(f"{name} must be non-negative and sum to 0.99-1.01")
    if p.location_distribution and not _sum_ok(p.location_distribution):
        errors.append("location_distribution must sum to 0.99-1.01")
    if not (18 <= p.age_min < p.age_max <= 100):
        errors.append("ages must satisfy 18 <= min < max <= 100")
    if not (1 <= p.size_mean <= 6 and 0.5 <= p.size_std <= 2):
        errors.append("household size mean must be 1-6 and std_dev 0.5-2")
    if not (2 <= p.identifiers_mean <= 15):
        errors.append("identifiers per person mean must be 2-15")
    if any(not (0 <= w <= 1) for w in p.identifier_type_weights.values()) or not p.identifier_type_weights:
        errors.append("identifier type weights must be in 0-1")
    if p.events_mean < 1:
        errors.append("events per person mean must be at least 1")
    if not (0 <= p.duration_min < p.duration_max):
        errors.append("durations must satisfy 0 <= min < max")
    if not (7 <= p.time_period_days <= 730):
        errors.append("time period must be 7-730 days")
    if p.temporal_pattern not in ("uniform", "daily", "weekly", "seasonal"):
        errors.append("temporal pattern must be uniform, daily, weekly or seasonal")
    if p.num_campaigns < 1:
        errors.append("num_campaigns must be at least 1")
    if not (1 <= p.campaign_min_days <= p.campaign_max_days):
        errors.append("campaign durations must satisfy 1 <= min <= max")
    if not p.channels or not p.segments:
        errors.append("channels and segments must not be empty")
    if not (0 < p.reach <= 1):
        errors.append("reach must be in (0, 1]")
    if not (0.001 <= p.response_rate <= 0.5):
        errors.append("response rate must be 0.001-0.5")
    if p.targeting not in ("segment", "all"):
        errors.append("targeting must be segment or all")
    if errors:
        raise ValueError("invalid generation config: " + "; ".join(errors))
    return p
