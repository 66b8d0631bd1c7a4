"""The cleaned, fully filled feature table that training reads.

Each match enters once, with its newest line.  The match date is parsed (day
first, then the lenient forms) and lines whose date stays unreadable are
dropped.  Then the lines are split into train and test, before anything is
learned: the medians that fill missing statistics and the club strengths come
from training lines only, and neither looks at the league, which is the class
to predict.  Half-time defaults, kick-off bucket, calendar parts, outcome
flags, paired totals and home shares and the season start year need no
learning; any cell still missing is set to zero (text to "0").
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktab.functions import dates as D
from sparktab.functions import features as X
from sparktab.operators import cleaning as C
from sparktab.operators import sampling as S
from sparktab.operators.dedupe import current_lines
from sparktab.operators.entities import attach_entity_score, entity_strength
from sparktab.plans.features import calendar_columns
from sparktab.session import scratch_path
from sparktab.sources.tables import read_table, store_and_read

RAW_COLUMNS = ["row_id", "source_file", "loaded_at", "Season", "Div", "HomeTeam", "AwayTeam",
               "FTHG", "FTAG", "FTR", "HTHG", "HTAG", "HTR"] + C.MATCH_STATS + ["split"]


def build_feature_table(rows: DataFrame, test_size: float = 0.3, seed: int = 42) -> DataFrame:
    """Cleaned feature table with its ``split`` from raw match lines (see the module notes)."""
    md = F.coalesce(D.parse_match_date("Date"), D.parse_day_first_lenient("Date"))
    dated = current_lines(rows).withColumn("match_date", md).where(F.col("match_date").isNotNull())
    split = store_and_read(S.stratified_split(dated, "Div", "row_id", test_size, seed), scratch_path(rows.sparkSession, "split-matches"))
    train = split.where(F.col("split") == "train")
    strength = entity_strength(train)
    filled = C.fill_defaults(split, {"HTHG": 0, "HTAG": 0, "HTR": "D"})
    filled = C.MedianImputer(C.MATCH_STATS).fit(train).transform(filled)
    derived = {"time_category": X.time_of_day("Time")}
    derived.update(calendar_columns(F.col("match_date")))
    derived.update(X.outcome_columns())
    derived.update(X.totals_and_shares())
    derived["season_start_year"] = X.season_start_year("Season")
    table = filled.select(*RAW_COLUMNS, "match_date", *[c.alias(n) for n, c in derived.items()])
    table = attach_entity_score(table, strength)
    return C.fill_all(table)


def clean_match_table(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned feature table of the folder's match lines."""
    return build_feature_table(read_table(spark, folder, "match_rows"))
