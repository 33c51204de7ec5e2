"""Periods of steady daily ticket counts, and the days on which the level changed."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbstats.functions.county import county_code
from curbstats.functions.parsing import non_empty, real_date
from curbstats.operators.ranking import count_by
from curbstats.schema import TICKET_YEARS

#: Shortest period in days, and what a period costs, as a multiple of the variance of the county's days.
SHORTEST, PRICE = 28, 15.0


def steady_periods(values: np.ndarray, shortest: int = SHORTEST, price: float = PRICE) -> list[int]:
    """First places of the periods into which a series is cut at the least total cost.

    A period costs the squared differences from its mean plus `price` times the series' variance.
    Of equal costs, the fewest periods and then the earliest cuts win. Every possible last period
    is tried for each place, so the result is the best of all.
    """
    n = len(values)
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (values, values * values))
    each, equal = price * values.var(), 1e-9 * max(1.0, squares[-1])
    cost, cuts = np.full(n + 1, np.inf), [()] * (n + 1)
    cost[0] = 0
    for end in range(shortest, n + 1):
        start = np.arange(end - shortest + 1)
        spread = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
        total = cost[start] + spread + each
        best = np.flatnonzero(total <= total.min() + equal)
        cuts[end] = min(((*cuts[i], int(i)) for i in best), key=lambda own: (len(own), own))
        cost[end] = total.min()
    return list(cuts[n]) if n >= shortest else [0]


def daily_count_change_points(tickets: DataFrame) -> DataFrame:
    """The ticket years of each county, cut where the level of its daily counts changed.

    Each day's count is taken against the county's mean for that weekday, days without tickets
    included. Tickets are counted by county and day first; only these counts, one for each day,
    reach the task that cuts a county's years.
    """
    first, last = pd.Timestamp(min(TICKET_YEARS), 1, 1), pd.Timestamp(max(TICKET_YEARS), 12, 31)
    day = real_date("issue_date")
    rows = tickets.where(non_empty("violation_county") & F.year(day).between(first.year, last.year)).select(
        county_code("violation_county").alias("county"), day.alias("day"))

    def cut(own: pd.DataFrame) -> pd.DataFrame:
        days = pd.date_range(first, last)
        counts = pd.Series(own["violations"].to_numpy(), pd.to_datetime(own["day"])).reindex(days, fill_value=0)
        starts = steady_periods((counts - counts.groupby(days.weekday).transform("mean")).to_numpy(np.float64))
        ends = [*starts[1:], len(days)]
        written = [int(counts.iloc[a:b].sum()) for a, b in zip(starts, ends)]
        return pd.DataFrame({"county": own["county"].iloc[0], "first_day": days[starts].date, "last_day": days[[b - 1 for b in ends]].date,
                             "violations": written, "daily_mean": [v / (b - a) for v, a, b in zip(written, starts, ends)]})

    return count_by(rows, ["county", "day"]).groupBy("county").applyInPandas(
        cut, "county string, first_day date, last_day date, violations long, daily_mean double")
