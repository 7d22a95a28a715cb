"""Physical-plan checks: broadcasts, group limits, pushed filters, no Python evaluation."""

import contextlib
import io

import pytest

from millrace.plans import cells, orders, traffic, words


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_lookup_broadcasts_proven_small_dimension(spark, sf001):
    assert "BroadcastHashJoin" in plan_of(orders.order_product_lookup(spark, sf001))


def test_top_n_limits_groups_before_shuffle(spark, sf001):
    plan = plan_of(orders.order_top_n(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_range_scan_and_prefix_reach_the_scan(spark, sf001):
    plan = plan_of(cells.cell_range_scan(spark, sf001))
    assert "GreaterThanOrEqual(row_key,1)" in plan and "LessThan(row_key,2)" in plan
    assert "StringStartsWith(row_key,0)" in plan_of(cells.cell_filter_row_prefix(spark, sf001))
    assert "EqualTo(family,base_info)" in plan_of(cells.cell_filter_family(spark, sf001))


def test_column_pruning(spark, sf001):
    plan = plan_of(cells.cell_latest_column(spark, sf001))
    assert "ReadSchema: struct<row_key:string,family:string,qualifier:string,version:bigint,value:binary>" in plan


@pytest.mark.parametrize("job", [traffic.flow_records_parsed, traffic.traffic_totals, words.word_count_ignore_case,
                                 orders.order_top_n, cells.cell_rows])
def test_no_python_evaluation(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_totals_combine_before_shuffle(spark, sf001):
    plan = plan_of(traffic.traffic_totals(spark, sf001))
    assert plan.count("HashAggregate") >= 4
    assert "ReadSchema: struct<rec_id:bigint,line:string>" in plan


def test_suggestions_limit_before_shuffle(spark, sf001):
    from millrace.plans import friends

    assert "WindowGroupLimit" in plan_of(friends.friend_suggestions(spark, sf001))


def test_app_log_json_parsed_once(spark, sf001):
    from millrace.plans import applogs
    from millrace.runtime import read_table

    df = applogs.clean_log_records(read_table(spark, sf001, "app_log"))
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    assert buf.getvalue().count("from_json(") == 1


def test_top_words_limit_in_each_task(spark, sf001):
    assert "TakeOrderedAndProject" in plan_of(words.word_top_k(spark, sf001))


def test_top_phones_limit_before_shuffle(spark, sf001):
    assert "WindowGroupLimit" in plan_of(traffic.traffic_top_phones_by_province(spark, sf001))


def test_pair_join_has_no_single_task_step(spark, sf001):
    from millrace.operators import graph
    from millrace.plans import friends

    plan = plan_of(graph.friend_pairs(friends.stored_edges(spark, sf001)))
    assert "Join" in plan
    assert "TakeOrderedAndProject" not in plan and "SinglePartition" not in plan
