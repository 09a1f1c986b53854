"""Test that random walks keep node values on the executors and never broadcast them, even for small graphs."""

from clickloom.operators import walks
from tests.rows import make_click, events
from tests.traffic import record_calls

CLICKS = [
    make_click(0, product=1),
    make_click(1, product=2),
    make_click(2, kind="purchase", product=2),
]


def test_browse_rank_never_broadcasts_scores(spark, monkeypatch, capsys):
    join_calls = record_calls(monkeypatch, walks, "skew_join")
    assert walks.browse_rank(events(spark, CLICKS), iterations=3).count() == 2
    for *_, joined_df in join_calls[-3:]:
        joined_df.explain()
    plans = capsys.readouterr().out
    assert plans.count("Join") == 3 and "Broadcast" not in plans


def test_purchase_chance_never_broadcasts_probabilities(spark, monkeypatch, capsys):
    join_calls = record_calls(monkeypatch, walks, "skew_join")
    walks.purchase_chance(events(spark, CLICKS), steps=3).explain()
    for *_, joined_df in join_calls[-2:]:
        joined_df.explain()
    plans = capsys.readouterr().out
    assert plans.count("Join") == 3 and "Broadcast" not in plans
