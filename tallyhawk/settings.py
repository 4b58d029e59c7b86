"""Business rule configuration shared by all jobs."""

from __future__ import annotations

import os
from dataclasses import dataclass, field, fields
from datetime import UTC, date, datetime
from decimal import Decimal

from tallyhawk.errors import ConfigurationError

ENV_PREFIX = "TALLYHAWK_"


def _to_naive_utc(timestamp: datetime) -> datetime:
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


_PARSERS = {
    "int": int,
    "Decimal": Decimal,
    "date": date.fromisoformat,
    "datetime": lambda text: _to_naive_utc(datetime.fromisoformat(text)),
    "tuple[int, ...]": lambda text: tuple(int(item) for item in text.split(",")),
}


@dataclass(frozen=True)
class Settings:
    """Thresholds and scope of an audit.

    Attributes:
        now: UTC run time, used to timestamp job output and measure data age.
        target_term: Legislative term whose members are ranked.
        term_start: First day of the target term, where party trajectories begin.
        history_terms: Terms whose party events are retained.
        expected_years: Years that the ledger should cover and that are loaded into the data lake.
        calendar_start: First day of the calendar. Months outside the calendar are never closed.
        calendar_end: Last day of the calendar.
        maturation_months: Number of months a period receives late-arriving entries after it first appears.
        alert_rank: Members ranked at or above this position trigger an alert.
        min_party_size: Parties with fewer members are reported but not ranked.
        sla_hours: Freshness SLA, as the maximum age of consumer data in hours.
        max_inconsistent_share: Maximum share of entries with inconsistent amounts.
        history_failure_budget: Maximum share of members whose history cannot be fetched.
        ownership_depth: Maximum traversal depth for ownership chains.
        min_owner_share: Minimum effective share for an owner to count as significant.
        poll_size: Maximum number of rows per poll of the operational ledger.
        jdbc_connections: Number of parallel connections used to read a database table.
    """

    now: datetime = field(default_factory=lambda: _to_naive_utc(datetime.now(UTC)))
    target_term: int = 57
    term_start: date = date(2023, 2, 1)
    history_terms: tuple[int, ...] = (56, 57)
    expected_years: tuple[int, ...] = (2023, 2024, 2025, 2026)
    calendar_start: date = date(2022, 1, 1)
    calendar_end: date = date(2026, 12, 31)
    maturation_months: int = 4
    alert_rank: int = 15
    min_party_size: int = 5
    sla_hours: int = 26
    max_inconsistent_share: Decimal = Decimal("0.003")
    history_failure_budget: Decimal = Decimal("0.01")
    ownership_depth: int = 5
    min_owner_share: Decimal = Decimal("0.25")
    poll_size: int = 50_000_000
    jdbc_connections: int = 16

    @property
    def calendar_years(self) -> range:
        return range(self.calendar_start.year, self.calendar_end.year + 1)

    @classmethod
    def from_env(cls) -> Settings:
        """Load settings, overriding the defaults with environment variables such as ``TALLYHAWK_ALERT_RANK=20``."""
        overrides = {}
        for setting in fields(cls):
            env_var = ENV_PREFIX + setting.name.upper()
            if env_var in os.environ:
                try:
                    overrides[setting.name] = _PARSERS[setting.type](
                        os.environ[env_var]
                    )
                except (ValueError, ArithmeticError) as error:
                    raise ConfigurationError(
                        f"{env_var} is not a valid {setting.type}"
                    ) from error
        return cls(**overrides)
