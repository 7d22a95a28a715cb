"""Each table-level job against reference SQL over the same Parquet tables."""

import pytest

from millrace.plans import applogs, baskets, cells, friends, numbers, orders, traffic, weblogs, words
from tests.oracle import assert_same

CASES = {
    "word_count": (words.word_count, words.WORD_COUNT_SQL),
    "word_count_ignore_case": (words.word_count_ignore_case, words.WORD_COUNT_IGNORE_CASE_SQL),
    "map_aggregate": (words.map_aggregate, words.MAP_AGGREGATE_SQL),
    "word_top_k": (words.word_top_k, words.WORD_TOP_K_SQL),
    "order_top_n": (orders.order_top_n, orders.ORDER_TOP_N_SQL),
    "order_top_n_clustered": (orders.order_top_n_clustered, orders.ORDER_TOP_N_SQL),
    "order_product_join": (orders.order_product_join, orders.ORDER_PRODUCT_JOIN_SQL),
    "order_product_lookup": (orders.order_product_lookup, orders.ORDER_PRODUCT_LOOKUP_SQL),
    "order_category_sales": (orders.order_category_sales, orders.ORDER_CATEGORY_SALES_SQL),
    "friend_edges": (friends.friend_edges, friends.FRIEND_EDGES_SQL),
    "friend_pairs": (friends.friend_pairs, friends.FRIEND_PAIRS_SQL),
    "common_friends": (friends.common_friends, friends.COMMON_FRIENDS_SQL),
    "friend_suggestions": (friends.friend_suggestions, friends.FRIEND_SUGGESTIONS_SQL),
    "app_log_clean": (applogs.app_log_clean, applogs.APP_LOG_CLEAN_SQL),
    "number_running_total": (numbers.number_running_total, numbers.NUMBER_RUNNING_TOTAL_SQL),
    "traffic_hourly_by_province": (traffic.traffic_hourly_by_province, traffic.TRAFFIC_HOURLY_BY_PROVINCE_SQL),
    "traffic_top_phones_by_province": (traffic.traffic_top_phones_by_province,
                                       traffic.TRAFFIC_TOP_PHONES_BY_PROVINCE_SQL),
    "flow_late_arrivals": (traffic.flow_late_arrivals, traffic.FLOW_LATE_ARRIVALS_SQL),
    "app_user_retention": (applogs.app_user_retention, applogs.APP_USER_RETENTION_SQL),
    "basket_rules": (baskets.basket_rules, baskets.BASKET_RULES_SQL),
    "cell_changes_between": (cells.cell_changes_between, cells.CELL_CHANGES_BETWEEN_SQL),
    "traffic_allowance_alerts": (traffic.traffic_allowance_alerts, traffic.TRAFFIC_ALLOWANCE_ALERTS_SQL),
    "web_log_visits": (weblogs.web_log_visits, weblogs.WEB_LOG_VISITS_SQL),
    "word_file_index": (words.word_file_index, words.WORD_FILE_INDEX_SQL),
    "member_table_upkeep": (cells.member_table_upkeep, cells.MEMBER_TABLE_UPKEEP_SQL),
    "member_values_at_load": (cells.member_values_at_load, cells.MEMBER_VALUES_AT_LOAD_SQL),
    "phrase_search": (words.phrase_search, words.PHRASE_SEARCH_SQL),
    "web_click_paths": (weblogs.web_click_paths, weblogs.WEB_CLICK_PATHS_SQL),
    "app_version_history": (applogs.app_version_history, applogs.APP_VERSION_HISTORY_SQL),
    "app_daily_active_users": (applogs.app_daily_active_users, applogs.APP_DAILY_ACTIVE_USERS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    job, sql = CASES[name]
    assert assert_same(job(spark, sf001), sf001, sql) > 0


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_tables(spark, odd, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd), odd, sql)
