"""Container for the typed feed tables used as join inputs."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession

from roadtoll.concurrency import map_concurrently
from roadtoll.feeds import Feed
from roadtoll.operators.parsing import parse_valid_lines
from roadtoll.operators.skew import HotKeys, find_hot_keys
from roadtoll.storage import stash


@dataclass(frozen=True)
class Tables:
    """Typed DataFrames indexed by feed, e.g. ``tables[PERSONS]``.

    For tables that are reparsed on every read, ``lines`` holds the raw lines used for hot key
    detection. ``hot`` caches the hot keys already detected, by feed and key column.
    """

    typed: Mapping[Feed, DataFrame] = field(default_factory=dict)
    lines: Mapping[Feed, DataFrame] = field(default_factory=dict)
    hot: Mapping[tuple[Feed, str], HotKeys] = field(default_factory=dict)

    def __getitem__(self, feed: Feed) -> DataFrame:
        return self.typed[feed]

    @property
    def spark(self) -> SparkSession:
        """The session that the tables belong to."""
        return next(iter(self.typed.values())).sparkSession

    def with_table(self, feed: Feed, df: DataFrame) -> "Tables":
        """Return a copy with one feed's table replaced and its raw lines and hot keys cleared."""
        lines = {other: raw_df for other, raw_df in self.lines.items() if other != feed}
        hot_keys = {key: counts for key, counts in self.hot.items() if key[0] != feed}
        return Tables({**self.typed, feed: df}, lines, hot_keys)

    def with_lines(
        self, feed: Feed, lines: DataFrame, sample: DataFrame | None = None
    ) -> "Tables":
        """Return a copy with a feed parsed from ``lines``; ``sample`` is a subset to check for skew."""
        probe_lines = lines if sample is None else sample
        parsed = self.with_table(feed, parse_valid_lines(lines, feed))
        return replace(parsed, lines={**self.lines, feed: probe_lines})

    def with_derived(self, feed: Feed, df: DataFrame) -> "Tables":
        """Return a copy with one feed filtered or extended; ``df`` must not add new hot keys."""
        return replace(self, typed={**self.typed, feed: df})

    def where(self, conditions: Mapping[Feed, Column | str]) -> "Tables":
        """Return a copy with each table filtered by its condition, if it has one."""
        filtered = {
            feed: self[feed].where(condition) for feed, condition in conditions.items()
        }
        return replace(self, typed={**self.typed, **filtered})

    def with_columns(self, feed: Feed, **columns: Column) -> "Tables":
        """Return a copy with derived columns added to one feed."""
        return self.with_derived(feed, self[feed].withColumns(columns))

    def stored(self, *feeds: Feed) -> "Tables":
        """Return a copy with the given feeds eagerly parsed and materialized for repeated reads."""
        materialized = map_concurrently(
            self.spark, lambda feed: stash(self[feed], feed.name), feeds
        )
        lines = {
            feed: raw_df for feed, raw_df in self.lines.items() if feed not in feeds
        }
        return Tables({**self.typed, **dict(zip(feeds, materialized))}, lines, self.hot)

    def parsed_once(self, feed: Feed) -> "Tables":
        """Materialize a feed to avoid parsing it twice, unless it is already a typed table."""
        return self.stored(feed) if feed in self.lines else self

    def probed(self, *keys: tuple[Feed, str]) -> "Tables":
        """Return a copy with hot keys of each (feed, column) pair precomputed for later joins."""
        detected = map_concurrently(self.spark, lambda key: self.hot_keys(*key), keys)
        return replace(self, hot={**self.hot, **dict(zip(keys, detected))})

    def hot_keys(self, feed: Feed, *keys: str) -> HotKeys:
        """Return a feed's hot keys for the given columns, using cached results if available."""
        if (feed, *keys) in self.hot:
            return self.hot[(feed, *keys)]
        if feed in self.lines:
            return find_hot_keys(
                self.lines[feed], keys, lambda sample: parse_valid_lines(sample, feed)
            )
        return find_hot_keys(self[feed], keys)
