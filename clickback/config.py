"""Run options for conversion selection and delivery."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime, timedelta, timezone

GOOGLE = "google_ads"
MICROSOFT = "microsoft_ads"
PLATFORMS = (GOOGLE, MICROSOFT)

# Conversion types and the families that share a retry budget.
TRIAL_START = "trial_start"
MONTHLY = "monthly_subscription"
YEARLY = "yearly_subscription"
DOCUMENT = "document_purchase"
CHAT = "chat_purchase"
REFUND = "refund"
CONVERSION_TYPES = (TRIAL_START, MONTHLY, YEARLY, DOCUMENT, CHAT)
EVENT_TYPES = CONVERSION_TYPES + (REFUND,)
SUBSCRIPTION_FAMILY = "subscription"
FAMILIES = (TRIAL_START, SUBSCRIPTION_FAMILY, DOCUMENT, CHAT)

# Ledger statuses.
SENT = "sent"
FAILED = "failed"
RETRACTED = "retracted"
STATUSES = (SENT, FAILED, RETRACTED)

# Outbox kinds.
CONVERSION = "conversion"
RETRACTION = "retraction"

@dataclass(frozen=True)
class SyncConfig:
    """Options of one sync run.

    ``as_of`` is the run clock. When it is ``None`` the jobs derive it from the
    data (the UTC midnight after the latest fact load), so a replay of a run
    selects exactly what the original run selected. ``recorded_at`` is the time
    stamped on ledger rows; by default ``as_of`` plus ``record_offset`` (the
    daily schedule time).
    """

    as_of: datetime | None = None
    lookback_days: int = 30
    max_retries: int = 3
    include_renewals: bool = False
    enhanced: bool = True
    currency: str = "USD"
    google_batch_size: int = 2000
    microsoft_batch_size: int = 1000
    record_offset: timedelta = timedelta(hours=7, minutes=30)
    recorded_at: datetime | None = None
    routing: str = "per_platform"
    dry_run: bool = False
    consent: str = "GRANTED"
    microsoft_consent: str = "G"
    api_response_limit: int = 1000
    error_message_limit: int = 2000
    response_excerpt: int = 200
    hot_key_rows: int = 1_000_000
    platforms: tuple[str, ...] = PLATFORMS

    def __post_init__(self) -> None:
        if self.routing not in ("per_platform", "legacy"):
            raise ValueError(f"routing must be 'per_platform' or 'legacy', not {self.routing!r}")
        if self.lookback_days < 0:
            raise ValueError("lookback_days must be >= 0")
        if self.google_batch_size <= 0 or self.microsoft_batch_size <= 0:
            raise ValueError("batch sizes must be positive")
        for name in ("as_of", "recorded_at"):
            value = getattr(self, name)
            if value is not None and value.tzinfo is None:
                raise ValueError(f"{name} must be timezone-aware")

    @property
    def cutoff(self) -> datetime:
        """Earliest event time inside the lookback (inclusive)."""
        return self.require_as_of() - timedelta(days=self.lookback_days)

    @property
    def record_time(self) -> datetime:
        """Time written into ``sent_at`` and ``created_at`` of new ledger rows."""
        if self.recorded_at is not None:
            return self.recorded_at
        return self.require_as_of() + self.record_offset

    def require_as_of(self) -> datetime:
        if self.as_of is None:
            raise ValueError("as_of is not resolved; call resolve_clock first")
        return self.as_of

    def batch_size(self, platform: str) -> int:
        return self.google_batch_size if platform == GOOGLE else self.microsoft_batch_size

    def with_as_of(self, as_of: datetime) -> "SyncConfig":
        return replace(self, as_of=as_of)


def utc(year: int, month: int, day: int, hour: int = 0, minute: int = 0, second: int = 0) -> datetime:
    """Aware UTC datetime, the only kind the jobs accept."""
    return datetime(year, month, day, hour, minute, second, tzinfo=timezone.utc)
