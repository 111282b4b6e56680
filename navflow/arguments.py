"""Job arguments, validated before any data is read or written."""

from __future__ import annotations

import calendar
import re
from dataclasses import dataclass
from datetime import date

from navflow.vocabulary import DEFAULT_MIN_COUNT

_DAY_PATTERN = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
_EDITION_PATTERN = re.compile(r"[a-z][a-z0-9-]*")
_TABLE_NAME_PATTERN = re.compile(r"[a-z0-9_]+")


class ArgumentError(ValueError):
    """A job argument is missing or malformed."""


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""

    start: date
    stop: date

    def __post_init__(self) -> None:
        if self.start > self.stop:
            raise ArgumentError(f"start {self.start} is after stop {self.stop}")

    @classmethod
    def of(cls, start: date | str, stop: date | str) -> Period:
        """Create a period from two dates or ``YYYY-MM-DD`` strings."""
        return cls(parse_day(start), parse_day(stop))

    @classmethod
    def month(cls, month: str) -> Period:
        """Create a period covering the calendar month given as ``YYYY-MM``."""
        start = parse_day(f"{month}-01")
        return cls(
            start, start.replace(day=calendar.monthrange(start.year, start.month)[1])
        )


@dataclass(frozen=True)
class Run:
    """Configuration for one run of the main job: output table, edition and date range."""

    table: str
    lang: str
    period: Period
    min_count: int = DEFAULT_MIN_COUNT
    refresh_etl: bool = False

    def __post_init__(self) -> None:
        check_table_name(self.table)
        if type(self.min_count) is not int or self.min_count < 0:
            raise ArgumentError(
                f"min_count must be a whole number >= 0, not {self.min_count!r}"
            )
        if not isinstance(self.refresh_etl, bool):
            raise ArgumentError(
                f"refresh_etl must be True or False, not {self.refresh_etl!r}"
            )


def parse_day(day: date | str) -> date:
    """Parse a strict ``YYYY-MM-DD`` string, or return a date unchanged."""
    if isinstance(day, date):
        return day
    _check_pattern(day, _DAY_PATTERN, "a day written YYYY-MM-DD")
    try:
        return date.fromisoformat(day)
    except ValueError as error:
        raise ArgumentError(f"{day!r} is not a real date") from error


def check_edition(lang: str) -> str:
    """Return ``lang`` if it is a well-formed edition code such as ``en`` or ``zh-yue``."""
    return _check_pattern(lang, _EDITION_PATTERN, "an edition code")


def check_table_name(name: str) -> str:
    """Return ``name`` if it is safe both as a catalog identifier and as a directory name."""
    return _check_pattern(
        name, _TABLE_NAME_PATTERN, "a table name made of a-z, 0-9 and _"
    )


def check_num_files(num_files: int | None) -> None:
    """Validate that ``num_files`` is positive, or None to derive the file count from data size."""
    if num_files is not None and num_files < 1:
        raise ArgumentError(f"num_files must be at least 1, not {num_files}")


def _check_pattern(value: str, pattern: re.Pattern[str], expected: str) -> str:
    if not isinstance(value, str) or not pattern.fullmatch(value):
        raise ArgumentError(f"{value!r} is not {expected}")
    return value
