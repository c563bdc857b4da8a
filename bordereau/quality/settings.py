"""Per-run configuration for lines of business, check severities and thresholds."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from decimal import Decimal

from bordereau.plans.fact import Layers
from bordereau.quality.checks import ERROR, WARN, Check
from bordereau.quality.portfolio import STANDARD_LIMITS, Limits


class SettingsError(ValueError):
    """Raised when settings contain an unknown check, an unknown severity or malformed lines."""


@dataclass(frozen=True)
class Settings:
    """Overrides for a single run. Omitted settings keep their defaults.

    ``severities`` is keyed by check name, such as ``fact.st.not_null``, and takes precedence over
    ``default_severity``.
    """

    lines: Sequence[str] | None = None
    default_severity: str | None = None
    severities: Mapping[str, str] = field(default_factory=dict)
    limits: Limits = STANDARD_LIMITS

    def __post_init__(self) -> None:
        configured_severities = {
            *self.severities.values(),
            *{self.default_severity} - {None},
        }
        if unknown := configured_severities - {WARN, ERROR}:
            raise SettingsError(f"unknown severities: {sorted(map(str, unknown))}")
        if self.lines is not None and not _is_code_collection(self.lines):
            raise SettingsError(
                f"lines must be a list of codes such as '171', not {self.lines!r}"
            )

    @classmethod
    def from_json(cls, text: str) -> "Settings":
        """Parse settings from a JSON object whose keys match the field names."""
        config = dict(json.loads(text, parse_float=Decimal))
        return cls(**config | {"limits": Limits(**config.get("limits", {}))})

    def for_layers(self, layers: Layers) -> Layers:
        """Return the layers with the configured lines of business applied, if any."""
        return layers if self.lines is None else replace(layers, lines=self.lines)

    def for_checks(self, checks: Sequence[Check]) -> list[Check]:
        """Return the checks with the severity overrides applied."""
        if unknown := self.severities.keys() - {check.name for check in checks}:
            raise SettingsError(f"unknown checks: {sorted(unknown)}")
        overrides = (
            self.severities.get(check.name, self.default_severity) for check in checks
        )
        return [
            replace(check, severity=severity or check.severity)
            for check, severity in zip(checks, overrides, strict=True)
        ]


def _is_code_collection(lines: Sequence[object]) -> bool:
    return not isinstance(lines, str) and {type(line) for line in lines} == {str}


STANDARD_SETTINGS = Settings()
