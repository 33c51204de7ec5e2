"""Street names that are probably misspelt."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbstats.functions.parsing import non_empty, normalize_street
from curbstats.operators.ranking import count_by


def street_name_repairs(tickets: DataFrame) -> DataFrame:
    """Each street that has a more common name one character away, with the most common of these.

    Case and spacing don't matter. Names with other digits or other one-character words are other
    streets, such as E 41 ST and W 42 ST. Two names are one insertion, deletion or change apart
    only if they share a form: the name itself or the name without one of its characters. So names
    are joined by their forms, and no two names without a common form are ever compared.
    """
    streets = count_by(tickets.select(normalize_street("street_name").alias("street")).where(non_empty("street")), ["street"], "tickets")
    single = F.array_join(F.filter(F.split("street", " "), lambda word: F.length(word) == 1), " ")
    marks = F.struct(F.regexp_replace("street", "[^0-9]", "").alias("digits"), single.alias("single"))
    without = F.transform(F.sequence(F.lit(1), F.length("street")), lambda i: F.concat(
        F.substring(F.col("street"), F.lit(1), i - 1), F.substring(F.col("street"), i + 1, F.length("street"))))
    forms = streets.withColumn("marks", marks).select("street", "tickets", "marks", F.explode(
        F.array_distinct(F.concat(F.array("street"), without))).alias("form"))
    common = forms.select("marks", "form", F.col("street").alias("suggestion"), F.col("tickets").alias("suggestion_tickets"))
    pairs = (forms.join(common, ["marks", "form"])
             .where((F.col("suggestion_tickets") > F.col("tickets")) & (F.levenshtein("street", "suggestion") == 1))
             .select("street", "tickets", "suggestion", "suggestion_tickets").distinct())
    best = F.min(F.struct((-F.col("suggestion_tickets")).alias("fewer"), "suggestion"))
    return pairs.groupBy("street", "tickets").agg(best.alias("best"), F.count(F.lit(1)).alias("candidates")).select(
        "street", "tickets", "best.suggestion", (-F.col("best.fewer")).alias("suggestion_tickets"), "candidates")


STREET_NAME_REPAIRS_SQL = r"""
WITH streets AS (
    SELECT street, count(*) AS tickets,
           regexp_replace(street, '[^0-9]', '', 'g') AS digits,
           list_filter(string_split(street, ' '), lambda word: length(word) = 1) AS single
    FROM (SELECT upper(regexp_replace(trim(street_name, E' \t\n\r\f\v'), '\s+', ' ', 'g')) AS street FROM parking_tickets) t
    WHERE street <> '' GROUP BY street),
pairs AS (
    SELECT a.street, a.tickets, b.street AS suggestion, b.tickets AS suggestion_tickets
    FROM streets a JOIN streets b ON a.digits = b.digits AND a.single = b.single AND b.tickets > a.tickets
     AND abs(length(a.street) - length(b.street)) <= 1 AND levenshtein(a.street, b.street) = 1)
SELECT street, any_value(tickets) AS tickets, first(suggestion ORDER BY suggestion_tickets DESC, suggestion) AS suggestion,
       max(suggestion_tickets) AS suggestion_tickets, count(*) AS candidates
FROM pairs GROUP BY street
"""
