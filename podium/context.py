"""Run context: who runs a load and when, fixed once per run.

Audit columns are stamped from this context rather than from ``current_date()``
so that a run is repeatable and a retry writes the same values.
"""

from __future__ import annotations

import datetime as dt
import getpass
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RunContext:
    user: str
    run_date: dt.date
    run_ts: dt.datetime | None = None

    def __post_init__(self) -> None:
        if self.run_ts is None:
            object.__setattr__(
                self,
                "run_ts",
                dt.datetime.combine(self.run_date, dt.time(0, 0), tzinfo=dt.timezone.utc),
            )

    @classmethod
    def now(cls, user: str | None = None) -> "RunContext":
        ts = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
        return cls(user or getpass.getuser(), ts.date(), ts)

    def user_col(self) -> Column:
        return F.lit(self.user)

    def date_col(self) -> Column:
        return F.lit(self.run_date).cast("date")

    def ts_col(self) -> Column:
        return F.lit(self.run_ts).cast("timestamp")
