"""The eleven report horizons and their return calculations, as SQL expressions.

The expressions require each series' `first_date`, `last_date` and `last_nav` columns, plus the
date and price matched to each horizon's target date.
"""

from dataclasses import dataclass

DAYS_PER_YEAR = 365.25


def annual_rate(ratio: str, days: str) -> str:
    """Return SQL for the CAGR implied by `ratio` over `days`; null if the ratio is negative."""
    exponent = f"try_divide({DAYS_PER_YEAR}d, {days})"
    return f"CASE WHEN {ratio} >= 0 THEN power({ratio}, {exponent}) - 1 END"


@dataclass(frozen=True)
class Horizon:
    """A lookback period from a series' last date to its latest price on or before `target`."""

    label: str
    target: str
    annualised: bool = False
    months: int | None = None

    @property
    def past_date(self) -> str:
        return f"past_date_{self.label.lower()}"

    @property
    def past_nav(self) -> str:
        return f"past_nav_{self.label.lower()}"

    @property
    def ratio(self) -> str:
        return f"try_divide(last_nav, {self.past_nav})"

    @property
    def absolute_return(self) -> str:
        """The return as a fraction; null if the past price is missing or zero."""
        return f"{self.ratio} - 1"

    @property
    def annual_return(self) -> str:
        """The return annualised over the actual elapsed days; null for horizons under a year.

        For a series at most one year old, the inception horizon falls back to the absolute return,
        because annualising a few weeks of performance would exaggerate it.
        """
        if not self.annualised:
            return "CAST(NULL AS double)"
        days = f"datediff(last_date, {self.past_date})"
        rate = annual_rate(self.ratio, days)
        if self.months:
            return rate
        return f"if({days} > {DAYS_PER_YEAR}d, {rate}, {self.absolute_return})"


def _make_month_horizon(label: str, months: int) -> Horizon:
    return Horizon(label, f"add_months(last_date, -{months})", months >= 12, months)


ONE_DAY = Horizon("1D", "date_sub(last_date, 1)")
YEAR_TO_DATE = Horizon("YTD", "date_sub(trunc(last_date, 'year'), 1)")
ONE_YEAR = _make_month_horizon("1Y", 12)
INCEPTION = Horizon("Inception", "first_date", annualised=True)

HORIZONS = (
    ONE_DAY,
    _make_month_horizon("1M", 1),
    _make_month_horizon("3M", 3),
    _make_month_horizon("6M", 6),
    YEAR_TO_DATE,
    ONE_YEAR,
    _make_month_horizon("2Y", 24),
    _make_month_horizon("3Y", 36),
    _make_month_horizon("5Y", 60),
    _make_month_horizon("10Y", 120),
    INCEPTION,
)


@dataclass(frozen=True)
class Measure:
    """A return column in the report, defined by its CSV header and SQL expression."""

    header: str
    expression: str


def _build_measures() -> dict[str, Measure]:
    measures = {}
    for horizon in HORIZONS:
        suffix = horizon.label.lower()
        measures[f"abs_{suffix}"] = Measure(
            f"{horizon.label}_Abs", horizon.absolute_return
        )
        if horizon.annualised:
            measures[f"cagr_{suffix}"] = Measure(
                f"{horizon.label}_CAGR", horizon.annual_return
            )
    return measures


# The seventeen measures keyed by column name, in report order: abs_1d to cagr_inception.
MEASURES = _build_measures()
