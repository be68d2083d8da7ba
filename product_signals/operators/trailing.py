"""Trailing-window aggregates over product histories, at a single cutoff or for many dates at once.

A ``TrailingMeasure`` is a SQL aggregate and a window length in days. It runs as a filtered aggregate whether its cutoff
is a literal or a column, which keeps daily builds and backfills consistent. For many dates, sums, slopes, monthly totals
and latest values are instead derived from running aggregates over each product's timeline, so their cost does not
depend on the window length.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, reduce

from pyspark.sql import DataFrame

from product_signals.concurrency import map_concurrently
from product_signals.functions.expressions import literal, to_aliased_columns
from product_signals.operators.frames import union_with_missing_columns
from product_signals.operators.timeseries import (
    PRODUCT_KEY,
    date_span,
    date_window_clause,
)
from product_signals.sources.workspace import materialize

PRODUCT_DAY_KEY = ("product_id", "date")
# Scopes with at most this many products are broadcast, so other products are filtered out during the scan.
MAX_BROADCAST_PRODUCTS = 1_000_000
# Spark estimates size from files, where millions of probes take a few megabytes. Never broadcast more than this many.
MAX_BROADCAST_PROBES = 100_000

_HAS_DATE = "date IS NOT NULL"
_MAX_DAYS_IN_MONTH = 31

PrepareFn = Callable[[DataFrame, Sequence[str]], DataFrame]


@dataclass(frozen=True, eq=False)
class Signal:
    """A set of values derived from one history table.

    ``values`` are row-level SQL expressions, and ``daily`` holds the aggregates that roll them up by product and day.
    ``prepare(rows, grain)`` optionally transforms the rows first; ``grain`` lists the keys they will be grouped by.
    ``depth`` is the number of consecutive rows per product that a single value depends on.
    """

    table: str
    values: Mapping[str, str]
    daily: Mapping[str, str]
    prepare: PrepareFn | None = None
    depth: int = 1

    def rows(
        self,
        history: DataFrame,
        date_filter: str = _HAS_DATE,
        grain: Sequence[str] = PRODUCT_DAY_KEY,
    ) -> DataFrame:
        """Select the signal's values from the history rows that match ``date_filter``."""
        df = history.filter(f"product_id IS NOT NULL AND {date_filter}")
        if self.prepare:
            df = self.prepare(df, grain)
        return df.selectExpr(
            *PRODUCT_DAY_KEY,
            *(f"{value} AS {name}" for name, value in self.values.items()),
        )

    def by_day(self, rows: DataFrame) -> DataFrame:
        """Aggregate the output of ``rows`` to one row per product and day."""
        return rows.groupBy(*PRODUCT_DAY_KEY).agg(*to_aliased_columns(**self.daily))


@dataclass
class Timeline:
    """A registry of the per-product window expressions that measures need. Duplicates are computed only once."""

    windows: dict[str, str] = field(default_factory=dict)
    marks: dict[str, str] = field(default_factory=dict)

    def so_far(self, aggregate: str, lag: int) -> str:
        """Register a running aggregate that ends ``lag`` days before the current row and return its column name."""
        window = f"{aggregate} {date_window_clause(frame=f'RANGE BETWEEN UNBOUNDED PRECEDING AND {lag} PRECEDING')}"
        return self.windows.setdefault(window, f"window_{len(self.windows)}")

    def listed(self, marker: str) -> str:
        """Register a per-product list of ``marker`` values and return its column name. ``marker`` should be mostly null."""
        return self.marks.setdefault(marker, f"marks_{len(self.marks)}")


@dataclass(frozen=True)
class TrailingMeasure:
    """An aggregate of a signal's daily values over ``days`` days (or all history), ending ``lag`` days before the cutoff."""

    signal: Signal
    expression: str
    days: int | None = None
    lag: int = 0

    @property
    def aggregate(self) -> str:
        """The SQL aggregate that defines the measure."""
        return self.expression

    def at(self, cutoff: str) -> str:
        """Build the filtered aggregate over one product's rows for the SQL expression ``cutoff``."""
        return f"({self.aggregate} FILTER (WHERE {self.covers(cutoff)}))"

    def covers(self, cutoff: str, date: str = "date") -> str:
        """Build a SQL predicate that checks whether a date falls in the measure's window."""
        window_end = f"date_sub({cutoff}, {self.lag})"
        return _date_range_predicate(window_end, window_end, self.days, date)

    @property
    def can_run(self) -> bool:
        """Whether the measure can be computed from running aggregates with ``running``."""
        return self.days is None

    def running(self, timeline: Timeline) -> str:
        """Express the measure in terms of running aggregates, using each row's date as its cutoff."""
        return timeline.so_far(self.aggregate, self.lag)


class _PrefixSumMeasure(TrailingMeasure):
    """A measure built from integer sums. These are exact, so a window's sum is the difference of two prefix sums.

    The expression must be null when the signal's values are null, as they are on timeline rows from other sources.
    """

    can_run = True

    def _so_far(self, timeline: Timeline, aggregate: str) -> tuple[str, str]:
        """Return SQL for the running sum or count just before the window starts and at its end."""
        before_start = (
            "NULL"
            if self.days is None
            else timeline.so_far(aggregate, self.lag + self.days)
        )
        return (
            f"coalesce({before_start}, 0L)",
            f"coalesce({timeline.so_far(aggregate, self.lag)}, 0L)",
        )

    def _in_window(self, timeline: Timeline, aggregate: str) -> str:
        before_start, at_end = self._so_far(timeline, aggregate)
        return f"({at_end} - {before_start})"


class Total(_PrefixSumMeasure):
    """The sum of an integer expression; null if the window has no values."""

    @property
    def aggregate(self) -> str:
        return f"sum({self.expression})"

    def running(self, timeline: Timeline) -> str:
        value_count = self._in_window(timeline, f"count({self.expression})")
        return (
            f"IF({value_count} > 0, {self._in_window(timeline, self.aggregate)}, NULL)"
        )


class MonthlyTotals(_PrefixSumMeasure):
    """The sums of an integer expression by calendar month, oldest first, omitting months with no values.

    The window must be bounded. The first and last months include only the days inside the window.
    """

    @property
    def aggregate(self) -> str:
        return f"sum({self.expression})"

    def at(self, cutoff: str) -> str:
        last_month = f"trunc(date_sub({cutoff}, {self.lag}), 'month')"
        months = [
            f"add_months({last_month}, {-offset})"
            for offset in reversed(range(self.days // 30 + 2))
        ]
        month_filters = (
            f"date BETWEEN {month} AND last_day({month}) AND {self.covers(cutoff)}"
            for month in months
        )
        return f"array_compact(array({', '.join(f'{self.aggregate} FILTER (WHERE {predicate})' for predicate in month_filters)}))"

    def running(self, timeline: Timeline) -> str:
        """Record the running count and sum at each month boundary, then difference adjacent markers to get the totals."""
        count = f"count({self.expression})"
        value = self.expression
        previous_day = timeline.so_far(f"max(nvl2({value}, date, NULL))", 1)
        is_first_in_month = (
            f"{value} IS NOT NULL AND {previous_day} < trunc(date, 'month')"
        )
        format_marker = "struct({} AS days, {} AS total)".format
        prior_totals = format_marker(
            f"{timeline.so_far(count, 0)} - 1",
            f"{timeline.so_far(self.aggregate, 0)} - ({value})",
        )
        month_markers = timeline.listed(
            f"IF({is_first_in_month}, {prior_totals}, NULL)"
        )
        start, end = map(
            format_marker,
            self._so_far(timeline, count),
            self._so_far(timeline, self.aggregate),
        )
        inner_markers = f"filter({month_markers}, mark -> mark.days > {start}.days AND mark.days < {end}.days)"
        month_total_fn = "(first, last) -> IF(last.days > first.days, last.total - first.total, NULL)"
        return f"array_compact(zip_with(array({start}) || {inner_markers}, {inner_markers} || array({end}), {month_total_fn}))"


class Slope(_PrefixSumMeasure):
    """The least-squares slope per day of an integer expression; null with fewer than two values.

    It uses exact sums of x, y, xy and x squared, so the result is bit-identical regardless of summation order.
    """

    @property
    def aggregate(self) -> str:
        return self._fitted(lambda aggregate: aggregate)

    def at(self, cutoff: str) -> str:
        return self._fitted(
            lambda aggregate: f"({aggregate} FILTER (WHERE {self.covers(cutoff)}))"
        )

    def running(self, timeline: Timeline) -> str:
        return self._fitted(lambda aggregate: self._in_window(timeline, aggregate))

    def _fitted(self, apply_window: Callable[[str], str]) -> str:
        to_decimal = "CAST({} AS decimal(19, 0))".format
        value = self.expression
        day = f"nvl2({self.expression}, bigint(unix_date(date)), NULL)"
        n = to_decimal(apply_window(f"count({value})"))
        x, y, xy, xx = (
            apply_window(f"sum({term})")
            for term in (day, value, f"{day} * {to_decimal(value)}", f"{day} * {day}")
        )
        return f"try_divide(double({n} * {xy} - {to_decimal(x)} * {y}), double({n} * {xx} - {to_decimal(x)} * {x}))"


class ObservedValues(TrailingMeasure):
    """An unordered array of (``date``, ``value``) structs, one for each observed day in the window."""

    @property
    def aggregate(self) -> str:
        return f"collect_list(struct(date, {self.expression} AS value))"


class Latest(TrailingMeasure):
    """One field of a signal's latest struct, such as ``cost.freight``. The struct's first field must be its date.

    The whole struct is selected: ties go to the greatest remaining fields, and nulls are not filled from older rows.
    """

    @property
    def aggregate(self) -> str:
        struct_col, _ = self.expression.split(".")
        return f"max({struct_col})"

    def at(self, cutoff: str) -> str:
        _, field_name = self.expression.split(".")
        return f"{super().at(cutoff)}.{field_name}"

    def running(self, timeline: Timeline) -> str:
        struct_col, field_name = self.expression.split(".")
        return f"{timeline.so_far(f'last({struct_col}, true)', self.lag)}.{field_name}"


@dataclass(frozen=True)
class ProbeScope:
    """Known bounds on the probes: a date range and, optionally, a table of products."""

    first: dt.date | None
    last: dt.date | None
    products: DataFrame | None = None

    @cached_property
    def has_few_products(self) -> bool:
        """Whether ``products`` is set and small enough to broadcast."""
        return (
            self.products is not None
            and self.products.count() <= MAX_BROADCAST_PRODUCTS
        )


def compute_measures_at_cutoff(
    tables: Mapping[str, DataFrame],
    measures: Mapping[str, TrailingMeasure],
    cutoff: dt.date | None,
) -> DataFrame:
    """Compute the measures at one cutoff for each product that has a row in the first measure's signal.

    Each signal is read only for its measures' lookback period and aggregated to one row per product before any join.
    """
    cutoff_expr = literal(cutoff)

    def read_signal(
        signal: Signal, signal_measures: Collection[TrailingMeasure]
    ) -> DataFrame:
        df = signal.rows(
            tables[signal.table],
            _date_range_predicate(
                cutoff_expr, cutoff_expr, _lookback_days(signal_measures)
            ),
            PRODUCT_KEY,
        )
        # Sums and maxima give the same result on raw rows as on daily rollups, so they can skip the daily shuffle.
        return (
            df
            if all(
                measure.aggregate in signal.daily.values()
                for measure in signal_measures
            )
            else signal.by_day(df)
        )

    return _aggregate_per_product(read_signal, measures, cutoff_expr)


def compute_measures_from_daily(
    days: Mapping[Signal, DataFrame],
    measures: Mapping[str, TrailingMeasure],
    cutoff: dt.date | None,
) -> DataFrame:
    """Like ``compute_measures_at_cutoff``, but for signals stored as daily rollups with a ``month`` column.

    No shuffle is needed if the tables are identically bucketed by product.
    """
    cutoff_expr = literal(cutoff)

    def read_signal(
        signal: Signal, signal_measures: Collection[TrailingMeasure]
    ) -> DataFrame:
        lookback = _lookback_days(signal_measures)
        month_filter = _date_range_predicate(
            cutoff_expr,
            cutoff_expr,
            lookback and lookback + _MAX_DAYS_IN_MONTH,
            "month",
        )
        return (
            days[signal]
            .filter(
                f"{month_filter} AND {_date_range_predicate(cutoff_expr, cutoff_expr, lookback)}"
            )
            .hint("merge")
        )

    return _aggregate_per_product(read_signal, measures, cutoff_expr)


def _aggregate_per_product(
    read_signal: Callable[[Signal, Collection[TrailingMeasure]], DataFrame],
    measures: Mapping[str, TrailingMeasure],
    cutoff: str,
) -> DataFrame:
    signal_dfs = [
        read_signal(signal, signal_measures.values())
        .groupBy(*PRODUCT_KEY)
        .agg(
            *to_aliased_columns(
                **{name: signal_measures[name].at(cutoff) for name in signal_measures}
            )
        )
        for signal, signal_measures in _group_by_signal(measures).items()
    ]
    joined_df = reduce(
        lambda left, right: left.join(right, "product_id", "left"), signal_dfs
    )
    return joined_df.selectExpr("product_id", *measures)


def compute_rolling_measures(
    tables: Mapping[str, DataFrame],
    measures: Mapping[str, TrailingMeasure],
    probes: DataFrame | None = None,
    scope: ProbeScope | None = None,
) -> DataFrame:
    """Compute the measures for many dates, using each date as its own cutoff.

    ``probes`` has one row per requested product and date; its other columns are preserved. It defaults to the product
    and date pairs in the first measure's signal. History outside all probe windows is skipped, which takes an extra
    scan of the probes to find their date range unless ``scope`` provides it.

    Every signal is first rolled up by day. Measures that cannot use running aggregates are computed only at the probes,
    with a range join to the days in their windows. Probes used by multiple steps are materialized once.
    """
    timeline_groups, range_join_groups = _plan_measure_groups(measures)
    if probes is not None:
        probes = (
            materialize(probes)
            if len(timeline_groups) + len(range_join_groups) > 1
            else probes
        )
        scope = scope or ProbeScope(*date_span(probes))

    def build_daily_dfs(group: Mapping[str, TrailingMeasure]) -> list[DataFrame]:
        by_signal = _group_by_signal(group).items()
        return [
            _days_in_scope(
                signal, tables[signal.table], list(signal_measures.values()), scope
            )
            for signal, signal_measures in by_signal
        ]

    if probes is None:
        probes = build_daily_dfs(measures)[0].select(*PRODUCT_DAY_KEY)
    exceeds_broadcast_limit = (
        bool(range_join_groups) and probes.count() > MAX_BROADCAST_PROBES
    )

    def compute_group(group: dict[str, TrailingMeasure]) -> DataFrame:
        if group in range_join_groups:
            return _compute_range_join_measures(
                *build_daily_dfs(group),
                group,
                probes.hint("merge") if exceeds_broadcast_limit else probes,
            )
        return _with_timeline_measures(
            build_daily_dfs(group),
            group,
            probes if group is timeline_groups[0] else probes.select(*PRODUCT_DAY_KEY),
        )

    group_dfs = ([] if timeline_groups else [probes]) + map_concurrently(
        probes.sparkSession, compute_group, timeline_groups + range_join_groups
    )
    # Each result has about as many rows as the probes, so none is worth broadcasting.
    joined_df = reduce(
        lambda left, right: left.join(
            right.hint("merge"), list(PRODUCT_DAY_KEY), "left"
        ),
        group_dfs,
    )
    return joined_df.selectExpr(*probes.columns, *measures)


def _plan_measure_groups(
    measures: Mapping[str, TrailingMeasure],
) -> tuple[list[dict[str, TrailingMeasure]], list[dict[str, TrailingMeasure]]]:
    """Split the measures into groups that share a timeline and groups that share a range join.

    A range join fans out rows by its lookback, so only the measures that require the join determine that lookback. Sums
    that fit within it reuse the join at no extra cost. All latest values share one timeline, while each signal's sums
    get their own so that other signals' rows do not slow them down.
    """
    timeline_groups: dict[Signal | None, dict[str, TrailingMeasure]] = {}
    range_join_groups: dict[tuple[Signal, bool], dict[str, TrailingMeasure]] = {}
    for signal, signal_measures in _group_by_signal(measures).items():
        join_measures = [
            measure
            for measure in signal_measures.values()
            if not measure.can_run and not isinstance(measure, ObservedValues)
        ]
        lookback = _lookback_days(join_measures) if join_measures else 0
        for name, measure in signal_measures.items():
            if not measure.can_run or (
                measure.days is not None and measure.days + measure.lag <= lookback
            ):
                range_join_groups.setdefault(
                    (signal, isinstance(measure, ObservedValues)), {}
                )[name] = measure
            else:
                timeline_groups.setdefault(
                    None if isinstance(measure, Latest) else signal, {}
                )[name] = measure
    return list(timeline_groups.values()), list(range_join_groups.values())


def _days_in_scope(
    signal: Signal,
    history: DataFrame,
    measures: Sequence[TrailingMeasure],
    scope: ProbeScope | None,
) -> DataFrame:
    """Return the daily rollup the probes need. If only latest values are used, older history collapses into one day."""
    if scope is None:
        return signal.by_day(signal.rows(history))
    if scope.has_few_products:
        history = history.join(
            scope.products.hint("broadcast"), "product_id", "left_semi"
        )
    date_filter = _date_range_predicate(
        literal(scope.first), literal(scope.last), _lookback_days(measures)
    )
    if all(
        isinstance(measure, Latest) and measure.days is None for measure in measures
    ):
        clamped_date = f"greatest(date, date_sub({literal(scope.first)}, {max(measure.lag for measure in measures)}))"
        df = signal.rows(history, date_filter, (*PRODUCT_KEY, clamped_date)).selectExpr(
            *PRODUCT_KEY, f"{clamped_date} AS date", *signal.values
        )
    else:
        df = signal.rows(history, date_filter)
    if scope.products is None or scope.has_few_products:
        return signal.by_day(df)
    # This join shuffles, so aggregate by day first to avoid skew from high-volume products.
    return signal.by_day(df).join(
        scope.products.hint("merge"), "product_id", "left_semi"
    )


def _with_timeline_measures(
    days: Sequence[DataFrame],
    measures: Mapping[str, TrailingMeasure],
    probes: DataFrame,
) -> DataFrame:
    """Add measures to the probes using running aggregates over the signals' daily rollups."""
    timeline = Timeline()
    measure_exprs = [
        f"{measure.running(timeline)} AS {name}" for name, measure in measures.items()
    ]
    df = union_with_missing_columns([probes.selectExpr("*", "true AS wanted"), *days])
    df = df.selectExpr(
        "*", *(f"{window} AS {name}" for window, name in timeline.windows.items())
    )
    if timeline.marks:
        # Attach the lists only to probe and marker rows. They are already partitioned and sorted, so this adds no shuffle.
        unbounded_window = date_window_clause(
            frame="ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
        )
        list_exprs = (
            f"collect_list({marker}) {unbounded_window} AS {name}"
            for marker, name in timeline.marks.items()
        )
        has_marker = " OR ".join(f"{marker} IS NOT NULL" for marker in timeline.marks)
        df = df.filter(f"wanted OR {has_marker}").selectExpr("*", *list_exprs)
    return df.filter("wanted").selectExpr(*probes.columns, *measure_exprs)


def _compute_range_join_measures(
    days: DataFrame, measures: Mapping[str, TrailingMeasure], probes: DataFrame
) -> DataFrame:
    """Compute one signal's measures, either all lists or all aggregates, for probes with data in the lookback period.

    Dates are binned into blocks of the longest lookback, so each probe joins only its own block and the previous one.
    """
    lookback = _lookback_days(measures.values())
    block_expr = f"floor(unix_date(date) / {lookback})"
    join_keys = [*PRODUCT_KEY, "block"]
    days = days.selectExpr("*", f"{block_expr} AS block")
    if not any(isinstance(measure, ObservedValues) for measure in measures.values()):
        binned_probes = probes.selectExpr(
            *PRODUCT_KEY,
            "date AS cutoff",
            f"explode(array({block_expr} - 1, {block_expr})) AS block",
        )
        matched_df = days.join(binned_probes, join_keys).filter(
            _date_range_predicate("cutoff", "cutoff", lookback)
        )
        aggregates = to_aliased_columns(
            **{name: measure.at("cutoff") for name, measure in measures.items()}
        )
        return (
            matched_df.groupBy(*PRODUCT_KEY, "cutoff")
            .agg(*aggregates)
            .withColumnRenamed("cutoff", "date")
        )
    # Collecting a list per probe would be slow, so collect once per block and filter the array for each probe.
    block_lists = days.groupBy(*join_keys).agg(
        *to_aliased_columns(
            **{name: measure.aggregate for name, measure in measures.items()}
        )
    )
    replicated_lists = block_lists.selectExpr(
        *PRODUCT_KEY, *measures, "explode(array(block, block + 1)) AS block"
    )
    merged_lists = replicated_lists.groupBy(*join_keys).agg(
        *to_aliased_columns(
            **{name: f"flatten(collect_list({name}))" for name in measures}
        )
    )
    filter_exprs = {
        name: f"filter({name}, day -> {measure.covers('date', 'day.date')})"
        for name, measure in measures.items()
    }
    binned_probes = probes.selectExpr(*PRODUCT_DAY_KEY, f"{block_expr} AS block")
    return binned_probes.join(merged_lists, join_keys).select(
        *PRODUCT_DAY_KEY, *to_aliased_columns(**filter_exprs)
    )


def _group_by_signal(
    measures: Mapping[str, TrailingMeasure],
) -> dict[Signal, dict[str, TrailingMeasure]]:
    grouped: dict[Signal, dict[str, TrailingMeasure]] = {}
    for name, measure in measures.items():
        grouped.setdefault(measure.signal, {})[name] = measure
    return grouped


def _lookback_days(measures: Iterable[TrailingMeasure]) -> int | None:
    """Return the longest lookback in days, including the cutoff, or ``None`` if any measure is unbounded."""
    lookbacks = [
        None if measure.days is None else measure.days + measure.lag
        for measure in measures
    ]
    return None if None in lookbacks else max(lookbacks)


def _date_range_predicate(
    first_cutoff: str, last_cutoff: str, days: int | None, date: str = "date"
) -> str:
    upper_bound = f"{date} <= {last_cutoff}"
    return (
        upper_bound
        if days is None
        else f"{date} > date_sub({first_cutoff}, {days}) AND {upper_bound}"
    )
