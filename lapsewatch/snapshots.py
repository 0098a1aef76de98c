"""Point-in-time snapshots: subscriber populations and their cutoff dates."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.dates import month_ends


@dataclass(frozen=True)
class Snapshot:
    """A subscriber population and its cutoff, the last date of data its features may use."""

    population: str
    cutoff: date
    labelled: bool = True

    @property
    def table(self) -> str:
        return f"{self.population}_population"

    @property
    def lists_row(self) -> Column:
        """A filter condition that matches this population's rows in a multi-population table."""
        return F.col("population") == self.population


@dataclass(frozen=True)
class Cycle:
    """The snapshots of one run: fit on ``train``, predict ``score``, backtest from ``prior``."""

    prior: Snapshot
    train: Snapshot
    score: Snapshot

    @classmethod
    def ending(cls, scoring_cutoff: date) -> "Cycle":
        """Build a monthly cycle with labelled snapshots at the two month ends before the cutoff."""
        prior_cutoff, train_cutoff = month_ends(scoring_cutoff - timedelta(1), 2)
        score_snapshot = Snapshot("score", scoring_cutoff, labelled=False)
        return cls(
            Snapshot("prior", prior_cutoff),
            Snapshot("train", train_cutoff),
            score_snapshot,
        )

    @property
    def current(self) -> tuple[Snapshot, Snapshot]:
        return self.train, self.score

    @property
    def tables(self) -> tuple[str, str]:
        """The table names of the training and scoring populations."""
        return self.train.table, self.score.table

    def named(self, population: str) -> Snapshot:
        for snapshot in (self.prior, *self.current):
            if snapshot.population == population:
                return snapshot
        raise ValueError(f"there is no population named {population!r}")


DEFAULT_CYCLE = Cycle.ending(date(2017, 2, 28))

ROSTER_KEYS = ("msno", "population", "cutoff")


@dataclass(frozen=True)
class Roster:
    """The union of several snapshots' subscribers, so that all can be processed in one pass.

    ``rows`` has the columns ``msno``, ``population``, ``cutoff`` and ``is_churn``. The label is
    always null for an unlabelled snapshot, so placeholder labels in its source table cannot leak
    into a model.
    """

    snapshots: tuple[Snapshot, ...]
    rows: DataFrame

    @classmethod
    def of(cls, populations: Mapping[Snapshot, DataFrame]) -> "Roster":
        if len({snapshot.population for snapshot in populations}) < len(populations):
            raise ValueError("each snapshot of a roster needs its own population name")
        population_dfs = [
            subscribers.select(
                "msno",
                F.lit(snapshot.population).alias("population"),
                F.expr(f"DATE '{snapshot.cutoff}' AS cutoff"),
                F.expr("is_churn" if snapshot.labelled else "int(NULL) AS is_churn"),
            )
            for snapshot, subscribers in populations.items()
        ]
        return cls(tuple(populations), reduce(DataFrame.union, population_dfs))

    @property
    def keys(self) -> DataFrame:
        return self.rows.select(*ROSTER_KEYS)

    @property
    def cutoffs(self) -> Column:
        """The distinct cutoff dates, as a sorted array column."""
        cutoff_dates = sorted({snapshot.cutoff for snapshot in self.snapshots})
        return F.array(*(F.expr(f"DATE '{cutoff}'") for cutoff in cutoff_dates))

    @property
    def last_cutoff(self) -> date:
        return max(snapshot.cutoff for snapshot in self.snapshots)
