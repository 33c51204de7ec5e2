"""Where ticketed vehicles turn up next."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbstats.functions.parsing import issue_minute, non_empty
from curbstats.operators.ranking import count_by
from curbstats.schema import TICKET_YEARS

#: Plates that stand for no vehicle.
PLACEHOLDERS = ("BLANKPLATE", "N/A", "999")
#: Share of a precinct's score that follows the vehicles; the rest is the same for all.
FOLLOWED = 0.85


def precinct_moves(tickets: DataFrame) -> DataFrame:
    """How often a vehicle's next ticket is in another precinct: origin, target, moves.

    A vehicle is (registration_state, plate_id) as written; its tickets are ordered by time, summons
    number and precinct. Tickets without a vehicle, a known precinct or a readable time in the
    ticket years are left out.
    """
    minute = issue_minute("issue_date", "violation_time")
    precinct = F.when(F.col("violation_precinct").rlike(r"^[0-9]{1,9}\z"), F.col("violation_precinct").try_cast("int"))
    known = (non_empty("plate_id") & ~F.col("plate_id").isin(*PLACEHOLDERS) & (precinct > 0)
             & F.year(F.date_from_unix_date((minute / 1440).cast("int"))).between(min(TICKET_YEARS), max(TICKET_YEARS)))
    rows = tickets.where(known).select("registration_state", "plate_id", minute.alias("minute"), "summons_number", precinct.alias("origin"))
    order = Window.partitionBy("registration_state", "plate_id").orderBy("minute", "summons_number", "origin")
    return count_by(rows.select("origin", F.lead("origin").over(order).alias("target")).where(F.col("origin") != F.col("target")),
                    ["origin", "target"], "moves")


def precinct_flow_rank(tickets: DataFrame) -> DataFrame:
    """Precincts with the vehicles that leave and reach them, and a score that follows these moves.

    A score is the share of time that a walker spends in a precinct who mostly goes where vehicles
    go, and else anywhere: FOLLOWED times what the precinct receives from others, each of which
    splits its score evenly over its moves out (over all precincts if it has none), plus an equal
    part for each. Only the counts of moves, one row for each pair of precincts, meet in one task.
    """
    def rank(pages: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        moves = pd.concat([pd.DataFrame({"origin": [], "target": [], "moves": []}, dtype="int64"), *pages])
        names, place = np.unique(np.concatenate([moves["origin"], moves["target"]]), return_inverse=True)
        if not len(names):
            return
        origin, target, n = place[:len(moves)], place[len(moves):], moves["moves"].to_numpy(np.float64)
        leaving, coming = (np.bincount(at, n, len(names)) for at in (origin, target))
        score, change = np.full(len(names), 1 / len(names)), 1.0
        while change > 1e-13:
            sent = np.bincount(target, score[origin] * n / leaving[origin], len(names)) + score[leaving == 0].sum() / len(names)
            new = (1 - FOLLOWED) / len(names) + FOLLOWED * sent
            new /= new.sum()
            score, change = new, np.abs(new - score).sum()
        yield pd.DataFrame({"precinct": names, "moves_out": leaving.astype(np.int64), "moves_in": coming.astype(np.int64), "score": score})

    return precinct_moves(tickets).coalesce(1).mapInPandas(rank, "precinct int, moves_out long, moves_in long, score double")
