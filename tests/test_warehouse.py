"""The JDBC extract splits a day into disjoint ranges that cover it."""

from feedscope.sources.warehouse import day_predicates


def test_day_predicates_cover_the_day():
    preds = day_predicates("2026-03-31", splits=4)
    assert preds[0] == ("time >= TIMESTAMP '2026-03-31 00:00:00' "
                        "AND time < TIMESTAMP '2026-03-31 06:00:00'")
    assert preds[-1].endswith("time < TIMESTAMP '2026-04-01 00:00:00'")
    assert len(preds) == 4
