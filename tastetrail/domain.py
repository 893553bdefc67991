"""Domain definitions: viewing categories, genres, engagement tiers and reporting periods."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta


@dataclass(frozen=True)
class Category:
    """A viewing category with its display label, internal column name and exact app names."""

    label: str
    column: str
    apps: tuple[str, ...] = ()


Categories = Sequence[Category]

# Viewing categories and their apps. Their order breaks ties and sets label order in taste strings.
CATEGORIES = (
    Category("Giải Trí", "giai_tri", ("RELAX",)),
    Category(
        "Phim Truyện",
        "phim_truyen",
        ("VOD", "FIMS_RES", "BHD_RES", "VOD_RES", "FIMS", "BHD", "DANET"),
    ),
    Category("Thiếu Nhi", "thieu_nhi", ("CHILD",)),
    Category("Thể Thao", "the_thao", ("SPORT",)),
    Category("Truyền Hình", "truyen_hinh", ("CHANNEL", "DSHD", "KPLUS", "KPlus")),
)
OTHER = Category("Other", "other_duration")

# Genres that can be assigned to a search keyword.
GENRES = ("C-DRAMA", "K-DRAMA", "Action", "Horror")

KEYWORD_BUDGET = 1000
BATCH_SIZE = 20


@dataclass(frozen=True)
class Tiers:
    """A three-tier scale defined by inclusive lower bounds for the high and medium tiers."""

    high: int
    medium: int
    labels: tuple[str, str, str] = ("High", "Medium", "Low")


ENGAGEMENT_DAYS = Tiers(high=20, medium=10)
ENGAGEMENT_PERCENT = Tiers(high=60, medium=30)
ACTIVITY_DAYS = Tiers(20, 10, ("Highly Active", "Moderately Active", "Low Activity"))


@dataclass(frozen=True)
class DateRange:
    """A date range from ``start`` to ``end``, inclusive."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(f"date range ends before it starts: {self}")

    def __str__(self) -> str:
        return f"{self.start} to {self.end}"

    def dates(self) -> list[date]:
        return [
            self.start + timedelta(n) for n in range((self.end - self.start).days + 1)
        ]

    def following(self) -> DateRange:
        """Return the range of equal length that starts the day after this one ends."""
        length = self.end - self.start + timedelta(1)
        return DateRange(self.start + length, self.end + length)


MONTH_PATTERN = "[0-9]{4}(0[1-9]|1[0-2])"

# Hardcoded because they are used in column names, which must not depend on the locale.
_MONTH_NAMES = (
    "January February March April May June July August September October November December"
).split()


@dataclass(frozen=True, order=True)
class Month:
    """A calendar month in ``YYYYMM`` format, matching the prefix of search folder names."""

    code: str

    def __post_init__(self) -> None:
        if not re.fullmatch(MONTH_PATTERN, self.code):
            raise ValueError(f"not a YYYYMM month: {self.code!r}")

    @property
    def year(self) -> int:
        return int(self.code[:4])

    @property
    def number(self) -> int:
        return int(self.code[4:])

    @property
    def name(self) -> str:
        return _MONTH_NAMES[self.number - 1]


@dataclass(frozen=True)
class MonthPair:
    """The two months whose search interests are compared."""

    before: Month
    after: Month

    def __post_init__(self) -> None:
        if self.after <= self.before:
            raise ValueError(f"{self.after.code} must come after {self.before.code}")

    @property
    def names(self) -> tuple[str, str]:
        """Month labels for column names, with the year appended only if they would collide."""
        before, after = self.before, self.after
        if before.name == after.name:
            return f"{before.name}{before.year}", f"{after.name}{after.year}"
        return before.name, after.name


VIEWING_RANGE = DateRange(date(2022, 4, 1), date(2022, 4, 20))
SEARCH_MONTHS = MonthPair(Month("202206"), Month("202207"))
