"""The retail warehouse as lazily composed DataFrames.

`RetailModel` turns the five raw tables into every warehouse table without
running anything: each property is a DataFrame whose plan Catalyst optimises
as a whole when it is written or collected. Column pruning reaches the scans,
so a report that needs two fact columns reads two columns.

Order matters twice. The fact is filled before dimensions are conformed, so a
missing fact key becomes the member -1. Dimensions are filled after the join,
so placeholder rows for -1 and orphan keys get 'UNKNOWN' labels.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.fill import fill_defaults
from ..operators.aggregate import approx_daily_aggregate, daily_aggregate
from ..operators.conform import conform_dimension, referenced_keys, unreferenced_rows
from ..operators.derive import attach_key, derive_dimension, value_keys
from ..operators.enrich import bounded_broadcast, lookup, unique_lookup
from ..operators.timeseries import activity_bounds, calendar_spine, gap_fill, moving_averages
from ..sources.parquet import RawTables
from ..spec import RETAIL, UNKNOWN_DATE, UNKNOWN_KEY, StarSpec


class RetailModel:
    """Lazy warehouse tables over raw inputs.

    `keysets`, when given, is a (dimension, key) table of the distinct filled
    fact keys, materialised by the build so that conforming and auditing do
    not rescan the fact. `value_keys`, when given, maps derived table names to
    already-written (value, key) tables, whose keys are then reused.
    """

    def __init__(self, raw: RawTables, spec: StarSpec = RETAIL,
                 keysets: DataFrame | None = None,
                 value_keys: dict[str, DataFrame] | None = None):
        self.raw = raw
        self.spec = spec
        self._keysets = keysets
        self._value_keys = dict(value_keys or {})

    # -- fact -----------------------------------------------------------------
    @cached_property
    def filled_fact(self) -> DataFrame:
        """Raw sales lines with typed defaults; the four fact keys get -1."""
        return fill_defaults(self.raw[self.spec.fact_table], keys=self.spec.fact_keys)

    @cached_property
    def base_fact(self) -> DataFrame:
        return self.filled_fact.drop(*self.spec.fact_drop)

    def calendar(self) -> DataFrame:
        return self.raw[self.spec.dimension("date").raw_table]

    @cached_property
    def dated_fact(self) -> DataFrame:
        """Fact lines with their sale date; undated lines get 1990-01-01.

        Looked up in the raw calendar, which for any key gives the same date as
        the conformed date dimension (a placeholder's filled date is the
        sentinel), without first collecting the fact's date keys. A star whose
        fact has a day of its own needs no calendar.
        """
        if self.spec.own_day:
            day = F.coalesce(F.col(self.spec.own_day).cast("date"), F.lit(UNKNOWN_DATE).cast("date"))
            return self.base_fact.withColumn(self.spec.date_col, day)
        d = self.spec.dimension("date")
        return lookup(self.base_fact, self.calendar(), d.fact_key, d.key,
                      {"d_date": self.spec.date_col},
                      defaults={self.spec.date_col: UNKNOWN_DATE})

    @cached_property
    def undated_excluded_fact(self) -> DataFrame:
        """Fact lines whose date key exists in the calendar, with that date."""
        d = self.spec.dimension("date")
        cal = bounded_broadcast(unique_lookup(self.calendar(), d.key,
                                              {"d_date": self.spec.date_col}, d.fact_key))
        return self.base_fact.join(cal, d.fact_key)

    # -- key sets and conformed dimensions ------------------------------------
    def keys(self, name: str) -> DataFrame:
        d = self.spec.dimension(name)
        if self._keysets is not None:
            return (self._keysets.where(F.col("dimension") == name)
                    .select(F.col("key").alias(d.key)))
        return referenced_keys(self.filled_fact, d.fact_key, d.key)

    @cached_property
    def keysets(self) -> DataFrame:
        """The key sets of all dimensions from one pass over their fact columns."""
        pairs = F.explode(F.array(*[
            F.struct(F.lit(d.name).alias("dimension"), F.col(d.fact_key).alias("key"))
            for d in self.spec.dimensions])).alias("p")
        return self.filled_fact.select(pairs).select("p.*").distinct()

    def conformed(self, name: str) -> DataFrame:
        """Referenced rows plus placeholders, filled, before derived keys."""
        d = self.spec.dimension(name)
        return conform_dimension(self.raw[d.raw_table], self.keys(name), d.key, d.drop)

    def audit(self, name: str) -> DataFrame:
        d = self.spec.dimension(name)
        return unreferenced_rows(self.raw[d.raw_table], self.keys(name), d.key)

    def value_keys(self, table: str) -> DataFrame:
        """(value, key) for every filled value of a derived attribute in the raw dimension."""
        if table in self._value_keys:
            return self._value_keys[table]
        dd = next(x for x in self.spec.derived if x.output_table == table)
        raw = self.raw[self.spec.dimension(dd.source).raw_table]
        return value_keys(raw, dd.attribute, dd.value_col, dd.key_col)

    def derived(self, table: str) -> DataFrame:
        """The derived dimension: values the conformed dimension holds, with keys."""
        dd = next(x for x in self.spec.derived if x.output_table == table)
        return derive_dimension(self.conformed(dd.source), self.value_keys(table), dd.attribute,
                                dd.value_col, dd.key_col)

    def dimension(self, name: str) -> DataFrame:
        """The conformed dimension with its derived keys attached."""
        out = self.conformed(name)
        for dd in self.spec.derived_of(name):
            out = attach_key(out, self.value_keys(dd.output_table), dd.attribute, dd.value_col,
                             dd.key_col, dd.parent_key_col)
        return out

    def keyed_raw(self, name: str) -> DataFrame:
        """Raw dimension rows with the derived keys of their filled attributes.

        For any referenced key this gives the same derived keys as the
        conformed dimension, so fact lines can be keyed without first
        collecting the fact's key set.
        """
        d = self.spec.dimension(name)
        raw = self.raw[d.raw_table]
        out = raw.select(d.key, *[F.coalesce(F.col(dd.attribute), F.lit("UNKNOWN"))
                                  .alias(dd.attribute) for dd in self.spec.derived_of(name)])
        for dd in self.spec.derived_of(name):
            out = attach_key(out, self.value_keys(dd.output_table), dd.attribute, dd.value_col,
                             dd.key_col, dd.parent_key_col)
        return out

    # -- enriched fact --------------------------------------------------------
    def fact_with(self, dims: dict[str, DataFrame] | None = None,
                  lines: DataFrame | None = None) -> DataFrame:
        """The dated fact plus derived keys looked up from the dimensions.

        `dims` maps a dimension name to a table carrying its key and derived
        keys (default: the raw dimension keyed by `keyed_raw`). `lines` replaces
        the dated fact, e.g. by one micro-batch of a stream.
        """
        dims = dims or {}
        out = self.dated_fact if lines is None else lines
        added = [self.spec.date_col]
        lead = [d.fact_key for d in self.spec.dimensions if d.name == "date"]
        for d in self.spec.dimensions:
            derived = self.spec.derived_of(d.name)
            if not derived:
                continue
            dim = dims.get(d.name)
            if dim is None:
                dim = self.keyed_raw(d.name)
            cols = {dd.parent_key_col: dd.fact_key_col for dd in derived}
            out = lookup(out, dim, d.fact_key, d.key, cols,
                         defaults={c: UNKNOWN_KEY for c in cols.values()})
            added += list(cols.values())
            lead.insert(0, d.fact_key)
        rest = [c for c in self.base_fact.columns if c not in lead]
        return out.select(*lead, *rest, *added)

    @cached_property
    def fact(self) -> DataFrame:
        return self.fact_with()

    # -- aggregates -----------------------------------------------------------
    def daily(self, entity: str, source: DataFrame | None = None) -> DataFrame:
        a = self.spec.daily_for(entity)
        src = self.dated_fact if source is None else source
        return daily_aggregate(src, self.spec.date_col, entity, self.spec.count_col,
                               a.distinct, self.spec.measures)

    def approx_daily(self, entity: str) -> DataFrame:
        a = self.spec.daily_for(entity)
        return approx_daily_aggregate(self.dated_fact, self.spec.date_col, entity,
                                      self.spec.count_col, a.distinct)

    # -- series ---------------------------------------------------------------
    def _daily_mean(self, source: DataFrame) -> DataFrame:
        s = self.spec
        return (source.groupBy(s.date_col, s.ma_entity)
                .agg(F.avg(s.quantity_col).alias(s.ma_value)))

    def bounds(self, daily: DataFrame | None = None) -> DataFrame:
        s = self.spec
        src = daily if daily is not None else self._daily_mean(self.dated_fact)
        return activity_bounds(src, s.ma_entity, s.date_col)

    def spine(self, daily: DataFrame | None = None) -> DataFrame:
        s = self.spec
        return calendar_spine(self.bounds(daily), self.calendar(), s.ma_entity, "d_date",
                              s.date_col)

    def gap_filled(self, daily: DataFrame | None = None) -> DataFrame:
        s = self.spec
        daily = daily if daily is not None else self._daily_mean(self.dated_fact)
        return gap_fill(self.spine(daily), daily, s.ma_entity, s.date_col, s.ma_value)

    def moving_averages(self, daily: DataFrame | None = None) -> DataFrame:
        s = self.spec
        return moving_averages(self.gap_filled(daily), s.ma_entity, s.date_col, s.ma_value,
                               s.ma_windows)

    def moving_averages_dated(self) -> DataFrame:
        return self.moving_averages(self._daily_mean(self.undated_excluded_fact))
