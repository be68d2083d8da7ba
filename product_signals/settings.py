"""Configurable business rules and configuration file loading."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, is_dataclass, replace
from pathlib import Path
from typing import Any, get_type_hints


@dataclass(frozen=True)
class ReadinessRules:
    """Listing requirements for launch. If a rule is ``None``, its check evaluates to null."""

    min_images: int | None = 7
    require_video: bool | None = True
    keyword_coverage_min: float | None = 0.9


@dataclass(frozen=True)
class GateThresholds:
    """Minimum margin of safety and unit margin required to pass the economics gate."""

    mos_cpc_ratio: float = 1.15
    unit_margin_min: float = 8.0


@dataclass(frozen=True)
class Stress:
    """Multipliers for the combined stress scenario."""

    cpc_up: float = 1.25
    cvr_down: float = 0.8
    freight_up: float = 1.2


@dataclass(frozen=True)
class AdvertisingSettings:
    """Click-to-sale conversion rate, and the fraction of the breakeven cost per click that is safe to bid."""

    conversion_rate: float = 0.05
    safety_factor: float = 0.8


@dataclass(frozen=True)
class DecisionThresholds:
    """Profit probability required for a Go, and below which a product that fails the gate is discarded."""

    go_from_probability: float = 0.7
    discard_below_probability: float = 0.3


NO_READINESS_RULES = ReadinessRules(None, None, None)


@dataclass(frozen=True)
class Settings:
    """Configuration shared by all jobs.

    ``append_history`` controls whether publishing also appends to the history tables. If ``history_database`` names a
    database in the session catalog, those tables are also registered there. A snapshot is overwritten only if the new
    row count is at least ``min_snapshot_share`` of the current one. ``product_buckets`` is the number of buckets in a
    bucketed build, which runs one task per bucket. A history backfill writes after every ``cutoffs_per_pass`` cutoffs.
    """

    readiness: ReadinessRules = ReadinessRules()
    thresholds: GateThresholds = GateThresholds()
    stress: Stress = Stress()
    advertising: AdvertisingSettings = AdvertisingSettings()
    decisions: DecisionThresholds = DecisionThresholds()
    append_history: bool = True
    history_database: str | None = None
    min_snapshot_share: float = 0.0
    product_buckets: int = 8
    cutoffs_per_pass: int = 52

    @classmethod
    def from_mapping(cls, config: Mapping[str, Any]) -> Settings:
        """Build settings from a parsed configuration.

        Omitted readiness rules are set to ``None``, so only explicitly configured rules apply to listings. All other
        omitted settings keep their defaults. An unknown name or invalid type raises ``ValueError``.
        """
        sections = dict(config)
        risk_section = sections.pop("risk", None) or {}
        return _apply_overrides(
            cls(readiness=NO_READINESS_RULES), {**sections, **risk_section}
        )


DEFAULTS = Settings()


def load_settings(path: str | Path) -> Settings:
    """Read settings from a TOML file, or from a YAML file if PyYAML is installed."""
    text = Path(path).read_text(encoding="utf-8")
    if Path(path).suffix not in (".yaml", ".yml"):
        return Settings.from_mapping(tomllib.loads(text))
    try:
        import yaml
    except ImportError as error:
        raise ValueError(
            f"reading {path} needs PyYAML; install it or use a TOML file"
        ) from error
    return Settings.from_mapping(yaml.safe_load(text) or {})


def _apply_overrides(defaults: Any, config: Mapping[str, Any]) -> Any:
    """Return a copy of ``defaults`` with the configured values, validating each against its declared type."""
    field_types = get_type_hints(type(defaults))
    overrides = {}
    for name, value in config.items():
        if name not in field_types:
            raise ValueError(
                f"unknown setting {name!r}; expected one of {', '.join(field_types)}"
            )
        if is_dataclass(field_types[name]) and isinstance(value, Mapping | None):
            value = _apply_overrides(getattr(defaults, name), value or {})
        elif type(value) is int and isinstance(0.0, field_types[name]):
            value = float(value)
        if not isinstance(value, field_types[name]):
            raise ValueError(f"setting {name!r} cannot be {value!r}")
        overrides[name] = value
    return replace(defaults, **overrides)
