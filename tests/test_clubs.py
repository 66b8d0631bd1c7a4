from sparktab.plans import clubs
from tests.oracle import assert_same, duck


def test_team_strength_matches_sql(spark, sf_mid):
    assert_same(clubs.team_strength(spark, sf_mid), duck(sf_mid), clubs.TEAM_STRENGTH_SQL, key=["team"])


def test_team_strength_odd(spark, odd_dir):
    assert_same(clubs.team_strength(spark, odd_dir), duck(odd_dir), clubs.TEAM_STRENGTH_SQL, key=["team"])


def test_attach_team_strength(spark, odd_dir):
    assert_same(clubs.attach_team_strength(spark, odd_dir), duck(odd_dir),
                clubs.ATTACH_TEAM_STRENGTH_SQL, key=["row_id"])


def test_distinct_teams(spark, odd_dir):
    assert_same(clubs.distinct_teams(spark, odd_dir), duck(odd_dir), clubs.DISTINCT_TEAMS_SQL,
                key=["team"])


def test_strength_hand_example(spark):
    from sparktab.operators.entities import entity_strength
    # A hosts B and wins; B draws with C; C hosts A and wins.
    df = spark.createDataFrame(
        [("A", "B", "H"), ("B", "C", " d"), ("C", "A", "H")], "HomeTeam string, AwayTeam string, FTR string")
    got = {r.team: r.strength for r in entity_strength(df).collect()}
    assert got == {"A": 1.5, "B": 0.5, "C": 2.0}
