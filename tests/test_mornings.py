"""Test that replaying daily loads prunes redundant rows before eligibility screening without changing results."""

from datetime import date, datetime, time
from itertools import count, product

import pytest
from pyspark.sql.functions import array, expr, spark_partition_id

from fieldtally.operators import mornings
from fieldtally.operators.repair import EligibilityLookup, find_hot_ids
from fieldtally.plans import loading
from fieldtally.queries import loads
from fieldtally.sources.tables import read_tables
from tests.support import (
    NO_BROADCAST,
    assert_matches_sql,
    make_df,
    get_query_plan,
    settings,
    write_tables,
)

WAVE = "Wave 8"
RESPONSE_STATES = [(3, 1), (4, 1), (4, 2), (None, 1), None]
SECOND_LINK_CASES = [None, "same", "sampled", "unsampled", "missing", "offline"]


def make_response(row_no, day, channel, link_id, respondent_id, state):
    return {
        "row_no": row_no,
        "snapshot_date": date(2024, 3, day),
        "channel": channel,
        "date_text": f"3/{day}/2024 9:{row_no % 60}" if row_no % 7 else None,
        "id_temp": respondent_id,
        "id": link_id,
        "status": state[0],
        "end_part_code": state[1],
    }


def write_histories(output_dir, link_cases):
    """Write synthetic respondents covering every three-day history, with and without a row from a second link."""
    responses, sample_keys, invited, status_rows, row_nos = (
        [],
        [("online", None), ("online", "open")],
        [("open",)],
        [],
        count(1),
    )
    for n, (history, link_case, prior_state) in enumerate(
        product(product(RESPONSE_STATES, repeat=3), link_cases, [None, (4, 1)])
    ):
        respondent_id, other_id = f"r{n}", f"x{n}"
        sample_keys += [
            ("online", other_id),
            ("online", respondent_id),
            ("offline", respondent_id),
        ]
        invited += [(respondent_id,)] * (n % 11 > 0)
        status_rows += (
            [
                (
                    respondent_id,
                    5,
                    "stored",
                    *prior_state,
                    None,
                    None,
                    datetime(2024, 3, 1),
                    WAVE,
                )
            ]
            if prior_state
            else []
        )
        for day, state in enumerate(history, 5):
            row_no = next(row_nos)
            if state:
                responses += [
                    make_response(
                        row_no,
                        day,
                        "online",
                        respondent_id,
                        respondent_id if day % 2 else None,
                        state,
                    )
                ] * (1 + n % 2)
                responses.append(
                    make_response(
                        next(row_nos),
                        day,
                        "online",
                        "open" if n % 3 else None,
                        None,
                        state,
                    )
                )
            if link_case and day == 6:
                link_id = {
                    "sampled": other_id,
                    "tied": other_id,
                    "unsampled": "unknown",
                    "missing": None,
                }.get(link_case, respondent_id)
                channel = "offline" if link_case == "offline" else "online"
                second_row_no = row_no if link_case == "tied" else next(row_nos)
                responses.append(
                    make_response(
                        second_row_no,
                        day,
                        channel,
                        link_id,
                        respondent_id,
                        RESPONSE_STATES[n % 3],
                    )
                )
    sample_frame = [
        (n, channel, link_id, f"source {n % 101}", n, 0)
        for n, (channel, link_id) in enumerate(sample_keys)
    ]
    tables = {
        "responses": responses,
        "sample_frame": sample_frame,
        "invited": invited,
        "status_state": status_rows,
    }
    return write_tables(output_dir, tables)


@pytest.fixture(scope="module")
def unchanged_dir(tmp_path_factory):
    """Write 50 synthetic interviews that repeat unchanged across six exports."""
    link_ids = [f"r{n}" for n in range(50)]
    export_entries = enumerate(product(range(5, 11), enumerate(link_ids)))
    tables = {
        "responses": [
            make_response(row_no, day, "offline", link_id, None, RESPONSE_STATES[n % 4])
            for row_no, (day, (n, link_id)) in export_entries
        ],
        "sample_frame": [
            (n, "offline", link_id, "Street", n, 0)
            for n, link_id in enumerate(link_ids)
        ],
        "invited": [],
        "status_state": [],
    }
    return write_tables(tmp_path_factory.mktemp("unchanged"), tables)


@pytest.fixture
def screened(monkeypatch):
    """Capture the DataFrames that reach the sample frame and invitation joins."""
    captured_dfs = []
    original_screen = EligibilityLookup.screen
    monkeypatch.setattr(
        EligibilityLookup,
        "screen",
        lambda self, df, hot_ids: captured_dfs.append(df)
        or original_screen(self, df, hot_ids),
    )
    return captured_dfs


def test_backfill_screens_unchanged_interviews_once(spark, unchanged_dir, screened):
    status_df = loads.catch_up_missed_loads(spark, unchanged_dir)
    assert_matches_sql(status_df, unchanged_dir, loads.CATCH_UP_MISSED_LOADS_SQL)
    assert [df.count() for df in screened] == [50]


def test_backfill_matches_sql_for_all_three_day_histories(spark, tmp_path):
    histories_dir = write_histories(tmp_path, [*SECOND_LINK_CASES, "tied"])
    table = loads.create_status_table(spark, histories_dir)
    with settings(spark, NO_BROADCAST):
        loading.backfill_loads(
            table,
            *read_tables(spark, histories_dir, *loading.EXPORT_TABLES),
            WAVE,
            time(6, 27),
        )
    assert_matches_sql(table.read(), histories_dir, loads.CATCH_UP_MISSED_LOADS_SQL)


def test_daily_totals_history_screens_unchanged_interviews_once(
    spark, unchanged_dir, screened
):
    totals_df = loads.daily_totals_history(spark, unchanged_dir)
    assert_matches_sql(totals_df, unchanged_dir, loads.DAILY_TOTALS_HISTORY_SQL)
    assert [df.count() for df in screened] == [50]


def test_daily_totals_history_matches_sql_for_all_three_day_histories(spark, tmp_path):
    """Omit the "tied" case: unlike the merge, the totals have no tiebreaker for distinct rows with the same ``row_no``."""
    histories_dir = write_histories(tmp_path, SECOND_LINK_CASES)
    with settings(spark, NO_BROADCAST):
        totals_df = loads.daily_totals_history(spark, histories_dir)
        assert_matches_sql(totals_df, histories_dir, loads.DAILY_TOTALS_HISTORY_SQL)


@pytest.mark.parametrize("leaked_id", [None, "leaked"])
def test_drop_redundant_rows_avoids_skew_for_hot_id_spanning_many_blocks(
    spark, leaked_id
):
    ids_df = spark.range(300_000).selectExpr("id AS row_no", "concat('r', id) AS id")
    template_df = make_df(
        spark, "responses", [make_response(1, 5, "online", None, leaked_id, (3, 1))]
    ).drop("row_no", "id")
    exports_df = ids_df.crossJoin(template_df).withColumns(
        {
            "id_temp": expr("if(row_no % 3 > 0, id_temp, NULL)"),
            "mornings": array("snapshot_date"),
        }
    )
    pruned_df = mornings.drop_redundant_rows(exports_df, find_hot_ids(exports_df))
    plan = get_query_plan(pruned_df)
    assert plan.count(") Exchange") == plan.count(") Sort") == 1, plan
    partition_sizes = [
        n_rows
        for _, n_rows in pruned_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 300_000 and max(partition_sizes) < 100_000
