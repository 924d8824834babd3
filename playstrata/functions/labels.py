"""Map codes and numeric ranges to labels."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Band:
    """A labelled numeric range. An omitted bound leaves that side unbounded."""

    label: str
    low: float | None = None
    high: float | None = None
    inclusive: bool = True

    def __post_init__(self) -> None:
        if self.low is not None and self.high is not None and self.low > self.high:
            raise ValueError(f"Band {self.label!r} starts above its end")

    def holds(self, value: Column) -> Column:
        """Check whether the value is within the band. Returns false for null."""
        in_range = value.isNotNull()
        if self.low is not None:
            in_range &= value >= self.low if self.inclusive else value > self.low
        if self.high is not None:
            in_range &= value <= self.high if self.inclusive else value < self.high
        return in_range


def recode(value: Column, labels: Mapping[str, str], default: str) -> Column:
    """Map codes to labels by exact match, using ``default`` for null or unmatched values."""
    return _first_match(
        ((value == code, label) for code, label in labels.items()), default
    )


def bucketize(value: Column, bands: Iterable[Band], default: str) -> Column:
    """Return the label of the first band containing the value, or ``default`` if none does."""
    return _first_match(((band.holds(value), band.label) for band in bands), default)


def _first_match(cases: Iterable[tuple[Column, str]], default: str) -> Column:
    return F.coalesce(
        *(F.when(condition, label) for condition, label in cases), F.lit(default)
    )
