"""Test that titles are paired by numeric ID, with the title text restored only for tie-breaking."""

import re

import pytest

from ranktide.analytics import stories
from tests.support import (
    assert_same_rows,
    at,
    create_history_df,
    minutes,
    collect_rows,
    make_run_rows,
)
from tests.test_large_histories import written_plans


@pytest.mark.parametrize("max_short_list", [2, 3])
def test_listings_are_indexed_by_hour_and_top_n_ties_break_by_title(
    spark, max_short_list
):
    title_lists = [["hub", related_title] for related_title in "jihgfedcba"] + [
        ["hub", "y", "z"],
        ["hub", "z"],
    ]
    runs = [
        make_run_rows(at("20:00") + minutes(5 * step), titles)
        for step, titles in enumerate(title_lists * 6)
    ]
    with written_plans() as plans:
        related_df = stories.related_titles(
            create_history_df(spark, *runs, *runs[:9]), max_short_list=max_short_list
        )
    _, indexing_plan, *_ = plans
    assert (
        re.search(r"hashpartitioning\(feed_id#\d+L, title#\d+L,", indexing_plan)
        and "explode" not in indexing_plan
    )
    expected = [(1, "z", 12), (2, "a", 6), (3, "b", 6), (4, "c", 6), (5, "d", 6)]
    assert_same_rows(
        collect_rows(
            related_df.where("title = 'hub'"), "position", "related_title", "together"
        ),
        expected,
    )
